"""Deduplicate long passages across documents using MinHash LSH on paragraphs.

Each line is a paragraph, represented as a set of word shingles. Paragraphs whose bands collide are verified by
exact Jaccard similarity, and each connected component's paragraphs are kept only in its earliest document.

Paragraph similarity misses a passage that is embedded in a longer paragraph or spans several short ones. To catch
these, every sliding window of ``min_words`` words is also treated as a paragraph, with a single MinHash as its band.
Consecutive windows usually share that value and are grouped into one run; only colliding runs are expanded into
windows, which must match exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sitetally import storage
from sitetally.llm import banding, corpus
from sitetally.llm.batches import (
    counts_to_offsets,
    to_list_array,
    split_batches,
    expand_ranges,
)
from sitetally.llm.corpus import DOC_KEY
from sitetally.llm.hashing import (
    find_anchored_runs,
    generate_seeds,
    compute_minhash,
    extend_window_hashes,
    hash_words,
)

_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_SPAN_SCHEMA = "start long, size long, unit long"
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_removed_words": pa.int64(),
        "n_shared_words": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
        "text": pa.string(),
    }
)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    threshold: float = 0.8,
    shingle: int = 5,
    num_bands: int = 8,
    rows_per_band: int = 3,
) -> DataFrame:
    """Return each ``doc_id`` and its ``text``, removing passages that also occur in a document with a smaller id.

    ``removed`` lists the removed word ranges (zero-based ``start`` and ``stop``) and ``n_removed_words`` counts their
    words; ``n_shared_words`` also counts duplicate words kept because this document is the earliest. Words are split
    on whitespace, lowercased and compared by 64-bit hash. A passage has at least ``min_words`` words. With the default
    banding, two paragraphs with similarity 0.8 collide with probability 0.997; exact duplicates are always found.

    Null text becomes empty, and long texts are never truncated. Null ids sort last. Rows that share an id, including
    duplicate rows, are not deduplicated against each other and each produce an output row. Other columns are
    ignored, and empty input produces empty output.
    """
    if not 1 <= shingle <= min_words // 2:
        raise ValueError("a passage must be at least two shingles long")
    hasher = _PassageHasher(min_words, shingle, num_bands, rows_per_band)
    texts = corpus.select_with_key(
        docs, F.col("doc_id").cast("long"), corpus.sanitize_text().alias("text")
    )
    with corpus.workspace(docs.sparkSession, "passages") as scratch_dir:
        units = texts.mapInArrow(
            hasher.units,
            f"order long, mark long, {_SPAN_SCHEMA}, anchor long, bands array<long>",
        )
        units = storage.stage(units, scratch_dir)
        paragraphs = units.where(F.col("anchor").isNull())
        first_occurrence = F.min(F.struct(*DOC_KEY, "start", "size", "bands")).alias(
            "first"
        )
        distinct = paragraphs.groupBy("unit").agg(
            first_occurrence, F.max("order").alias("last"), F.count("*").alias("copies")
        )
        distinct = storage.stage(
            distinct.select("unit", "first.*", "last", "copies"), scratch_dir
        )
        bucket_members = banding.find_candidate_buckets(distinct, scratch_dir)
        runs = _find_colliding_runs(
            units.where(F.col("anchor").isNotNull()), scratch_dir
        )

        candidate_paragraphs = distinct.join(
            bucket_members, "unit", "left_semi"
        ).withColumn("whole", F.lit(True))
        candidate_runs = runs.where(F.col("order") == F.col("first")).withColumn(
            "whole", F.lit(False)
        )
        hashes = _fetch_span_hashes(
            texts,
            candidate_paragraphs.unionByName(candidate_runs, allowMissingColumns=True),
            hasher,
            scratch_dir,
        )

        shingles = hashes.where("whole").withColumnRenamed("hashes", "content")
        roots = banding.find_similar_components(
            bucket_members, shingles, lambda content: content, threshold, scratch_dir
        )
        spans = _to_word_spans(
            _find_repeated_paragraphs(paragraphs, distinct, roots, scratch_dir), shingle
        )
        spans = spans.union(_to_word_spans(runs, min_words)).union(
            _to_word_spans(_find_repeated_windows(hashes, scratch_dir), min_words)
        )
        spans = storage.stage(
            spans.groupBy(*DOC_KEY).agg(F.collect_set("span").alias("spans"))
        )
    return (
        texts.join(spans, DOC_KEY, "left")
        .drop(*DOC_KEY)
        .mapInArrow(_remove_passages, from_arrow_schema(_RESULT_SCHEMA))
    )


@dataclass
class _PassageHasher:
    least_words: int
    shingle: int
    bands: int
    band_rows: int

    def units(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield long paragraphs with their LSH ``bands``, and window runs with their ``anchor``.

        Each row covers ``size`` shingles or windows from word offset ``start``; ``unit`` is the sum of their hashes.
        """
        for batch in split_batches(batches, "text"):
            lines = pc.split_pattern(batch["text"], "\n")
            words, line_offsets = hash_words(lines.flatten())
            doc_offsets = line_offsets[lines.offsets.to_numpy()]
            shingles, anchors, windows = self._levels(words)

            long_lines = np.flatnonzero(np.diff(line_offsets) >= self.least_words)
            sizes = np.diff(line_offsets)[long_lines] - self.shingle + 1
            rows, span_hashes, starts = _build_span_rows(
                batch, doc_offsets, shingles, line_offsets[long_lines], sizes
            )
            seeds = generate_seeds(self.bands * self.band_rows).reshape(self.bands, -1)
            bands = np.stack(
                [
                    sum(compute_minhash(span_hashes, seed, starts) for seed in band)
                    for band in seeds
                ],
                axis=1,
            )
            bands = to_list_array(
                bands.view(np.int64).ravel(), np.arange(len(rows) + 1) * self.bands
            )
            yield rows.append_column(
                "anchor", pa.nulls(len(rows), pa.int64())
            ).append_column("bands", bands)

            window_counts = np.maximum(np.diff(doc_offsets) - self.least_words + 1, 0)
            runs = find_anchored_runs(
                anchors,
                self.least_words - 2 * self.shingle + 1,
                doc_offsets[:-1],
                window_counts,
            )
            rows = _build_span_rows(batch, doc_offsets, windows, runs.start, runs.size)[
                0
            ]
            rows = rows.append_column("anchor", pa.array(runs.anchor))
            yield rows.append_column("bands", pa.nulls(len(rows), bands.type))

    def contents(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each candidate span's ``hashes``: shingle hashes for ``whole`` paragraphs, window hashes for runs."""
        for batch in split_batches(batches, "text"):
            words, doc_offsets = hash_words(batch["text"])
            shingles, _, windows = self._levels(words)
            row_indices, spans = (
                pc.list_parent_indices(batch["spans"]).to_numpy(),
                batch["spans"].flatten(),
            )
            start, size, is_paragraph = (
                spans.field(name).to_numpy(False) for name in ("start", "size", "whole")
            )
            span_hashes = np.append(shingles, windows)[
                expand_ranges(
                    doc_offsets[row_indices] + start + ~is_paragraph * len(shingles),
                    size,
                )
            ]
            rows = batch.select(DOC_KEY).take(row_indices).append_column("span", spans)
            yield rows.append_column(
                "hashes",
                to_list_array(span_hashes.view(np.int64), counts_to_offsets(size)),
            )

    def _levels(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return shingle, anchor and window hashes. Anchors span two shingles so common phrases do not collide."""
        shingles = extend_window_hashes(words, 1, self.shingle)
        anchors = extend_window_hashes(shingles, self.shingle, 2 * self.shingle)
        return (
            shingles,
            anchors,
            extend_window_hashes(anchors, 2 * self.shingle, self.least_words),
        )


def _build_span_rows(
    batch: pa.RecordBatch,
    doc_offsets: np.ndarray,
    hashes: np.ndarray,
    positions: np.ndarray,
    sizes: np.ndarray,
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Return one row per span, the spans' concatenated hashes, and each span's start offset in those hashes."""
    row_indices = np.searchsorted(doc_offsets, positions, "right") - 1
    span_hashes = hashes[expand_ranges(positions, sizes)]
    starts = counts_to_offsets(sizes)[:-1]
    span_columns = (
        positions - doc_offsets[row_indices],
        sizes,
        np.add.reduceat(span_hashes, starts).view(np.int64),
    )
    rows = pa.record_batch(
        [*batch.select(DOC_KEY).take(row_indices).columns, *span_columns],
        [*DOC_KEY, "start", "size", "unit"],
    )
    return rows, span_hashes, starts


def _get_document_ranges(df: DataFrame, key: str) -> DataFrame:
    """Return the ``first`` and ``last`` document in which each key occurs."""
    return df.groupBy(key).agg(
        F.min("order").alias("first"), F.max("order").alias("last")
    )


def _filter_cross_document(doc_ranges: DataFrame, scratch_dir: str) -> DataFrame:
    return storage.stage(doc_ranges.where(F.col("first") < F.col("last")), scratch_dir)


def _find_colliding_runs(runs: DataFrame, scratch_dir: str) -> DataFrame:
    """Return runs whose anchor occurs in multiple documents, with the document range of their exact duplicates."""
    shared_anchors = _filter_cross_document(
        _get_document_ranges(runs, "anchor"), scratch_dir
    )
    runs = storage.stage(
        runs.join(shared_anchors, "anchor", "left_semi").drop("anchor", "bands"),
        scratch_dir,
    )
    return storage.stage(
        runs.join(
            storage.stage(_get_document_ranges(runs, "unit"), scratch_dir), "unit"
        ),
        scratch_dir,
    )


def _fetch_span_hashes(
    texts: DataFrame, candidates: DataFrame, hasher: _PassageHasher, scratch_dir: str
) -> DataFrame:
    span = F.struct("start", "size", "unit", "whole", "copies")
    spans = candidates.groupBy(*DOC_KEY).agg(F.collect_set(span).alias("spans"))
    df = texts.drop("doc_id").dropDuplicates(DOC_KEY).join(spans, DOC_KEY)
    schema = "order long, mark long, span struct<start:long, size:long, unit:long, whole:boolean, copies:long>"
    df = df.mapInArrow(hasher.contents, f"{schema}, hashes array<long>")
    return storage.stage(df.select(*DOC_KEY, "span.*", "hashes"), scratch_dir)


def _find_repeated_paragraphs(
    paragraphs: DataFrame, distinct: DataFrame, roots: DataFrame, scratch_dir: str
) -> DataFrame:
    """Return paragraphs whose connected component spans multiple documents, with its document range."""
    components = distinct.join(roots, "unit", "left").groupBy(
        F.coalesce("root", "unit").alias("root")
    )
    doc_ranges = _filter_cross_document(
        components.agg(F.min("order").alias("first"), F.max("last").alias("last")),
        scratch_dir,
    )
    with_roots = paragraphs.join(roots, "unit", "left").withColumn(
        "root", F.coalesce("root", "unit")
    )
    return with_roots.join(doc_ranges, "root")


def _find_repeated_windows(hashes: DataFrame, scratch_dir: str) -> DataFrame:
    """Explode candidate runs and return the windows found in multiple documents, with their document ranges."""
    windows = hashes.where(~F.col("whole")).select(
        *DOC_KEY, "start", F.posexplode("hashes").alias("offset", "window")
    )
    windows = windows.select(
        *DOC_KEY, (F.col("start") + F.col("offset")).alias("start"), "window"
    )
    return windows.join(
        _filter_cross_document(_get_document_ranges(windows, "window"), scratch_dir),
        "window",
    ).withColumn("size", F.lit(1))


def _to_word_spans(df: DataFrame, width: int) -> DataFrame:
    """Convert cross-document matches of ``size`` windows, each ``width`` words long, to word spans.

    A span is flagged for removal (``cut``) unless it is in the earliest document.
    """
    stop = F.col("start") + F.col("size") + (width - 1)
    span = F.struct(
        "start", stop.alias("stop"), (F.col("order") > F.col("first")).alias("cut")
    )
    return df.where(F.col("first") < F.col("last")).select(*DOC_KEY, span.alias("span"))


def _remove_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        starts, stops, remove_flags = (
            field.to_numpy(False) for field in batch["spans"].flatten().flatten()
        )
        offsets = counts_to_offsets(
            pc.list_value_length(batch["spans"]).fill_null(0).to_numpy()
        )
        rows = batch.drop_columns("spans").to_pylist()
        for row, low, high in zip(rows, offsets, offsets[1:]):
            row_starts, row_stops, should_remove = (
                starts[low:high],
                stops[low:high],
                remove_flags[low:high],
            )
            removed_spans = _merge_spans(
                row_starts[should_remove], row_stops[should_remove]
            )
            row["text"], row["removed"] = (
                _remove_spans(row["text"], removed_spans),
                removed_spans,
            )
            row["n_removed_words"] = sum(end - begin for begin, end in removed_spans)
            row["n_shared_words"] = sum(
                end - begin for begin, end in _merge_spans(row_starts, row_stops)
            )
        yield pa.RecordBatch.from_pylist(rows, _RESULT_SCHEMA)


def _merge_spans(starts: np.ndarray, stops: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping and adjacent spans."""
    if not len(starts):
        return []
    starts, stops = np.sort(starts), np.sort(stops)
    gaps = starts[1:] > stops[:-1]
    return list(
        zip(
            starts[np.append(True, gaps)].tolist(),
            stops[np.append(gaps, True)].tolist(),
        )
    )


def _remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """Remove word spans. An interior span is replaced by a newline if it contained one, otherwise by a space."""
    word_bounds = (
        [word.span() for word in _WORD_PATTERN.finditer(text)] if spans else []
    )
    parts, cursor = [], 0
    for start, stop in spans:
        low = word_bounds[start - 1][1] if start else 0
        high = word_bounds[stop][0] if stop < len(word_bounds) else len(text)
        parts.append(text[cursor:low])
        if start and stop < len(word_bounds):
            parts.append("\n" if "\n" in text[low:high] else " ")
        cursor = high
    return "".join([*parts, text[cursor:]])
