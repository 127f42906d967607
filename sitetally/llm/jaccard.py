"""Jaccard similarity self-join on documents' word n-grams, using the Chosen Path algorithm.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018). In each run, every tree
node defines its own random permutation of the n-grams, and a set follows the branch given by its MinHash. Two sets
take the same branch with probability equal to their similarity. Small buckets are compared by brute force. Sets in
oversized buckets are rebucketed at a greater depth, with enough extra runs to maintain recall. Buckets still
oversized at the maximum depth hold mostly similar sets and are compared exhaustively in tiles of bounded size.

Identical sets are deduplicated first. Pairs are counted within the task that compares them and are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitetally import storage
from sitetally.llm import corpus
from sitetally.llm.batches import (
    to_binary_array,
    counts_to_offsets,
    flatten_bytes,
    flatten_values,
    group_offsets,
    to_list_array,
    split_batches,
    expand_ranges,
    rebatch_by_key,
)
from sitetally.llm.corpus import DOC_KEY
from sitetally.llm.hashing import (
    generate_seeds,
    compute_minhash,
    extend_window_hashes,
    hash_words,
)
from sitetally.operators.components import connected_components

_BLOCK_GRAMS = 500_000
_MATRIX_CELLS = 1 << 22


def find_similar_documents(
    docs: DataFrame,
    threshold: float = 0.8,
    words: int = 5,
    recall: float = 0.999,
    bucket_sets: int = 128,
    block_sets: int = 512,
    depths: Sequence[int] = (2, 4, 6),
) -> DataFrame:
    """Return each row's key, ``doc_id``, ``n_links``, and its connected component's ``class_id`` and ``class_size``.

    Two documents are linked if the Jaccard similarity of their n-gram sets is at least ``threshold``. Every link is
    verified, and is found with probability at least ``recall``. The class id is the smallest ``doc_id`` in the class,
    and ``is_first`` marks that document; null ids sort last, and a hash of the text breaks ties. A bucket with more
    than ``bucket_sets`` sets is oversized, and a tile holds two blocks of about ``block_sets`` sets each.

    Words are lowercased and split on whitespace; n-grams and sets are identified by 64-bit hashes. A text with
    fewer than ``words`` words forms a single n-gram, and a null or blank text matches nothing. Texts are never
    truncated. Duplicate rows are linked to each other and each produce an output row. Other columns are ignored,
    and empty input returns an empty result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and words > 0 and depths):
        raise ValueError(
            "the threshold must be in (0, 1] and the recall in (0, 1); words and depths are required"
        )
    levels = [
        (depth, runs_needed(threshold, depth, 1 - (1 - recall) / len(depths)))
        for depth in depths
    ]
    texts = corpus.select_with_key(
        docs, F.col("doc_id").cast("long"), corpus.sanitize_text().alias("text")
    )
    with corpus.workspace(docs.sparkSession, "jaccard") as scratch_dir:
        schema = (
            "order long, mark long, doc_id long, set long, size long, paths array<long>"
        )
        signatures = storage.stage(
            texts.mapInArrow(
                partial(_compute_signatures, words=words, level=levels[0]), schema
            ),
            scratch_dir,
        )
        first_doc = F.min(F.struct(*DOC_KEY, "doc_id", "size", "paths")).alias("first")
        sets = (
            signatures.filter(F.col("size") > 0)
            .groupBy("set")
            .agg(first_doc, F.count("*").alias("copies"))
        )
        sets = storage.stage(sets.select("set", "copies", "first.*"), scratch_dir)

        members, n_oversized = _build_buckets(sets, bucket_sets, scratch_dir)
        candidates = sets.join(members, "set", "left_semi").select(
            *DOC_KEY, "set", "copies", "size"
        )
        ngrams = (
            texts.dropDuplicates(DOC_KEY)
            .join(candidates, DOC_KEY)
            .select("set", "copies", "size", "text")
        )
        ngrams = ngrams.mapInArrow(
            partial(_texts_to_ngrams, words=words),
            "set long, copies long, size long, grams binary",
        )
        ngrams = storage.stage(ngrams, scratch_dir)

        leaf_members = []
        for level in levels[1:]:
            if not n_oversized:
                break
            leaf_members.append(members.filter(~F.col("crowded")))
            to_rebucket = ngrams.join(
                members.filter("crowded"), "set", "left_semi"
            ).select("set", "size", "grams")
            to_rebucket = to_rebucket.mapInArrow(
                partial(_ngrams_to_paths, level=level),
                "set long, size long, paths array<long>",
            )
            members, n_oversized = _build_buckets(
                storage.stage(to_rebucket, scratch_dir), bucket_sets, scratch_dir
            )

        tiles = _build_tiles(
            reduce(DataFrame.unionByName, leaf_members, members),
            ngrams,
            block_sets,
            scratch_dir,
        )
        links = tiles.mapInArrow(
            partial(_compare_tiles, threshold=threshold),
            "set long, links long, root long",
        )
        return storage.stage(
            _assign_classes(
                signatures, sets, storage.stage(links, scratch_dir), scratch_dir
            )
        )


def deduplicate_by_class(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep one copy of the first document in each class from :func:`find_similar_documents`, with all its columns."""
    return (
        corpus.deduplicate_rows(docs)
        .join(classes.filter("is_first"), DOC_KEY, "left_semi")
        .select("row.*")
    )


def runs_needed(threshold: float, depth: int, recall: float) -> int:
    """Return the runs needed for two sets at the threshold to share a path of this depth with the given recall."""
    collision_prob = threshold**depth
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
    )


def _build_buckets(
    sets: DataFrame, bucket_sets: int, scratch_dir: str
) -> tuple[DataFrame, int]:
    """Return one row per set and shared path, and the number of those rows in oversized (``crowded``) buckets.

    The ``bucket`` id is its smallest set id, which merges buckets that different runs find for the same group.
    """
    set_paths = sets.select("set", "size", F.explode_outer("paths").alias("path"))
    shared_paths = (
        set_paths.groupBy("path")
        .agg(F.min("set").alias("bucket"), F.count("*").alias("sets"))
        .filter("sets > 1")
    )
    members = set_paths.join(storage.stage(shared_paths, scratch_dir), "path")
    members = members.select(
        "set", "size", "bucket", (F.col("sets") > bucket_sets).alias("crowded")
    )
    return corpus.stage_and_count(members, F.col("crowded"), scratch_dir)


def _build_tiles(
    members: DataFrame, ngrams: DataFrame, block_sets: int, scratch_dir: str
) -> DataFrame:
    """Split each bucket into blocks and build one tile per block pair, partitioned and sorted by ``tile``.

    Each set carries its ``earlier`` buckets so that a pair is counted only in the first bucket it shares.
    """
    n_blocks = F.greatest(
        F.count("*") / block_sets,
        F.sum(F.least("size", F.lit(_BLOCK_GRAMS))) / _BLOCK_GRAMS,
    )
    block_counts = (
        members.select("bucket", "set", "size")
        .distinct()
        .groupBy("bucket")
        .agg(F.ceil(n_blocks).alias("blocks"))
    )
    members = members.join(storage.stage(block_counts, scratch_dir), "bucket")
    set_buckets = members.groupBy("set").agg(
        F.collect_set(F.struct("bucket", "blocks")).alias("places")
    )

    df = ngrams.join(set_buckets, "set").select(
        "set", "copies", "grams", "places", F.inline_outer("places")
    )
    df = df.withColumn(
        "earlier", F.filter("places.bucket", lambda bucket: bucket < F.col("bucket"))
    )
    df = df.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    block = F.pmod("set", "blocks")
    other_block = F.col("other")
    tile_id = F.xxhash64(
        "bucket", F.least(block, other_block), F.greatest(block, other_block)
    )
    df = df.select(
        tile_id.alias("tile"),
        F.signum(block - other_block).alias("side"),
        "set",
        "copies",
        "earlier",
        "grams",
    )
    n_partitions = int(ngrams.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n_partitions, "tile").sortWithinPartitions(
        "tile", "side", "set"
    )


def _assign_classes(
    signatures: DataFrame, sets: DataFrame, links: DataFrame, scratch_dir: str
) -> DataFrame:
    roots = connected_components(links.select("set", "root"), scratch_dir).toDF(
        "set", "root"
    )
    sets = sets.join(roots, "set", "left").join(
        links.groupBy("set").agg(F.sum("links").alias("links")), "set", "left"
    )
    degree = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    doc_ref = F.struct(*DOC_KEY, "doc_id").alias("first")
    sets = sets.select(
        "set",
        F.coalesce("root", "set").alias("root"),
        degree.alias("links"),
        "copies",
        doc_ref,
    )
    sets = storage.stage(sets.filter(F.col("links") > 0), scratch_dir)
    classes = sets.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("copies").alias("members")
    )
    joined = signatures.join(
        sets.join(storage.stage(classes, scratch_dir), "root"), "set", "left"
    )
    representative = F.coalesce("leader", doc_ref)
    return joined.select(
        *DOC_KEY,
        "doc_id",
        representative["doc_id"].alias("class_id"),
        F.coalesce("members", F.lit(1)).alias("class_size"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        (representative == doc_ref).alias("is_first"),
    )


def _build_ngram_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram hashes and the per-text offsets. Short texts are padded to one n-gram."""
    hashes, offsets = hash_words(texts)
    word_counts = np.diff(offsets)
    starts = counts_to_offsets(np.maximum(word_counts, words))
    padded = np.zeros(starts[-1], np.uint64)
    padded[expand_ranges(starts[:-1], word_counts)] = hashes
    sizes = np.where(word_counts > 0, np.diff(starts) - words + 1, 0)
    ngrams = extend_window_hashes(padded, 1, words)[expand_ranges(starts[:-1], sizes)]
    offsets = counts_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        ngrams[start:end].sort()
    is_first = ngrams != np.roll(ngrams, 1)
    is_first[offsets[:-1][sizes > 0]] = True
    return ngrams[is_first], counts_to_offsets(is_first)[offsets]


def _compute_paths(
    ngrams: np.ndarray, offsets: np.ndarray, depth: int, n_runs: int
) -> pa.Array:
    """Return the node that each non-empty set reaches in each run. A node's id seeds its permutation."""
    sizes = np.diff(offsets)
    non_empty = sizes > 0
    nodes = np.tile(generate_seeds(n_runs), (non_empty.sum(), 1))
    for run in range(n_runs):
        for _ in range(depth):
            nodes[:, run] = compute_minhash(
                ngrams,
                np.repeat(nodes[:, run], sizes[non_empty]),
                offsets[:-1][non_empty],
            )
    return to_list_array(
        nodes.view(np.int64).ravel(), counts_to_offsets(non_empty * n_runs)
    )


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], words: int, level: tuple[int, int]
) -> Iterator[pa.RecordBatch]:
    """Compute each document's ``set`` id (the sum of its n-gram hashes), set size and paths at the first depth."""
    for batch in split_batches(batches, "text"):
        ngrams, offsets = _build_ngram_sets(batch["text"], words)
        set_ids = np.diff(counts_to_offsets(ngrams.view(np.int64))[offsets])
        result = batch.drop_columns("text").append_column("set", pa.array(set_ids))
        yield result.append_column("size", pa.array(np.diff(offsets))).append_column(
            "paths", _compute_paths(ngrams, offsets, *level)
        )


def _texts_to_ngrams(
    batches: Iterable[pa.RecordBatch], words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        ngrams, offsets = _build_ngram_sets(batch["text"], words)
        yield batch.drop_columns("text").append_column(
            "grams", to_binary_array(ngrams.view(np.uint8), offsets * 8)
        )


def _ngrams_to_paths(
    batches: Iterable[pa.RecordBatch], level: tuple[int, int]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "grams"):
        data, offsets = flatten_bytes(batch["grams"])
        yield batch.drop_columns("grams").append_column(
            "paths", _compute_paths(data.view(np.uint64), offsets // 8, *level)
        )


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield each matched set's linked document count (``links``) and smallest connected set id (``root``) per tile."""
    for batch in rebatch_by_key(batches, "tile"):
        set_ids, copies, sides = (
            batch[name].to_numpy() for name in ("set", "copies", "side")
        )
        data, offsets = flatten_bytes(batch["grams"])
        ngrams = data.view(np.uint64)
        offsets = offsets // 8
        earlier_buckets, earlier_offsets = flatten_values(batch["earlier"])
        link_counts = np.zeros(len(batch), np.int64)
        roots = set_ids.copy()
        for start, end in pairwise(group_offsets(batch["tile"].to_numpy())):
            left = slice((sides[start:end] <= 0).sum())
            right = slice((sides[start:end] < 0).sum(), None)
            sizes = np.diff(offsets[start : end + 1])
            intersections = _count_intersections(
                ngrams, offsets[start : end + 1], left, right
            )
            is_match = (
                intersections / (sizes[left, None] + sizes[right] - intersections)
                >= threshold
            )
            is_match &= (
                _count_intersections(
                    earlier_buckets, earlier_offsets[start : end + 1], left, right
                )
                == 0
            )
            left_idx, right_idx = np.nonzero(np.triu(is_match, 1 - right.start))
            src = np.append(left_idx, right_idx + right.start) + start
            dst = np.append(right_idx + right.start, left_idx) + start
            np.add.at(link_counts, src, copies[dst])
            while (needs_update := roots[src] > roots[dst]).any():
                np.minimum.at(roots, src[needs_update], roots[dst[needs_update]])
        yield pa.record_batch(
            [set_ids, link_counts, roots], ["set", "links", "root"]
        ).filter(link_counts > 0)


def _count_intersections(
    values: np.ndarray, offsets: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Compute the intersection size of each left set with every other right set by multiplying incidence matrices."""
    n_sets = len(offsets) - 1
    order = np.argsort(values[offsets[0] : offsets[-1]])
    value_counts = np.diff(group_offsets(values[offsets[0] + order]))
    rows = np.repeat(np.arange(n_sets), np.diff(offsets))[order][
        np.repeat(value_counts > 1, value_counts)
    ]
    value_counts = value_counts[value_counts > 1]
    columns = np.repeat(np.arange(len(value_counts)), value_counts)
    col_offsets = counts_to_offsets(value_counts)

    intersections = np.zeros((n_sets, n_sets))[left, right]
    chunk_size = max(_MATRIX_CELLS // n_sets, 1)
    for start, end in pairwise(
        [*range(0, len(value_counts), chunk_size), len(value_counts)]
    ):
        incidence = np.zeros((n_sets, end - start), np.float32)
        incidence[
            rows[col_offsets[start] : col_offsets[end]],
            columns[col_offsets[start] : col_offsets[end]] - start,
        ] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections
