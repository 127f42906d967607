"""Exact substring deduplication using a suffix array built one bucket at a time.

Suffixes are bucketed by anchor (minimizer): the substring with the smallest hash in their first ``length`` bytes.
Suffixes that share a prefix of that length therefore land in the same bucket. Adjacent suffixes usually share an
anchor, so they are shuffled as one text segment, and no task needs the rest of the corpus. A bucket whose anchor
occurs only once cannot contain a duplicate and is never fetched. Identical segments are deduplicated before the
shuffle, and buckets that are still oversized are split using longer anchors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitetally import storage
from sitetally.llm import corpus
from sitetally.llm.batches import (
    to_binary_array,
    counts_to_offsets,
    flatten_bytes,
    group_offsets,
    split_batches,
    expand_ranges,
    rebatch_by_key,
)
from sitetally.llm.corpus import DOC_KEY
from sitetally.llm.hashing import Runs, find_anchored_runs, mix64, extend_window_hashes
from sitetally.llm.suffix_sort import MIN_DEPTH, suffix_ranks

_SPAN_COLUMNS = [*DOC_KEY, "start", "stop"]
_SPAN_SCHEMA = "order long, mark long, start long, stop long"
_SEGMENT_SCHEMA = f"{_SPAN_SCHEMA}, anchor long, copies long, bytes binary"
_CHUNK_BYTES = 1 << 16
_BLOCK_BYTES = 1 << 17
_MAX_LENGTH = 1_000


def remove_repeats(
    docs: DataFrame, length: int = 200, bucket_bytes: int = _BLOCK_BYTES
) -> DataFrame:
    """Remove every ``length``-byte substring that occurs more than once in the UTF-8 texts.

    All occurrences are removed, including overlapping ones and those within one document; matches never cross
    document boundaries. Returns ``doc_id``, ``n_bytes``, the merged removed ``spans`` (zero-based ``start`` and
    ``stop``) and the ``kept`` bytes, which may end mid-character. Buckets larger than ``bucket_bytes`` are split,
    which does not affect the result.

    Null text is treated as empty, and long texts are never truncated. Ids may be null or non-unique. Duplicate rows
    match each other and each produce an output row. Other columns are ignored, and empty input produces empty output.
    """
    if not MIN_DEPTH <= length <= _MAX_LENGTH or not 0 < bucket_bytes <= 1 << 20:
        raise ValueError(
            f"the length must be {MIN_DEPTH} to {_MAX_LENGTH}, and a bucket at most 1 MB"
        )
    text_bytes = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    texts = corpus.select_with_key(docs, "doc_id", text_bytes.alias("bytes"))
    with corpus.workspace(docs.sparkSession, "repeats") as scratch_dir:
        segments = _find_candidate_segments(texts.drop("doc_id"), length, scratch_dir)
        distinct_segments, duplicate_spans = _build_bounded_buckets(
            segments, length, bucket_bytes, scratch_dir
        )
        buckets = distinct_segments.repartition("anchor").sortWithinPartitions("anchor")
        matches = buckets.mapInArrow(
            partial(_sort_buckets, length=length), _SPAN_SCHEMA
        ).unionByName(duplicate_spans)
        spans = matches.groupBy(*DOC_KEY).agg(
            F.collect_set(F.struct("start", "stop")).alias("spans")
        )
        endpoints = spans.select(
            *DOC_KEY,
            *(
                F.sort_array(f"spans.{field}").alias(field)
                for field in ("start", "stop")
            ),
        )
        spans = storage.stage(
            endpoints.select(
                *DOC_KEY, _merge_spans(F.col("start"), F.col("stop")).alias("spans")
            )
        )

    joined = texts.join(spans, DOC_KEY, "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    n_bytes = F.length("bytes").cast("long").alias("n_bytes")
    return joined.select(
        "doc_id",
        n_bytes,
        "spans",
        _remove_spans(F.col("bytes"), F.col("spans")).alias("kept"),
    )


def _find_candidate_segments(
    texts: DataFrame, length: int, scratch_dir: str
) -> DataFrame:
    """Return the text segments whose anchor occurs more than once."""

    def extract_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "bytes"):
            runs = _find_runs(batch["bytes"], length, length // 3)
            columns = [*batch.select(DOC_KEY).take(runs.sequence).columns, *runs[1:]]
            yield pa.record_batch(columns, [*DOC_KEY, *Runs._fields[1:]])

    def fetch_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "bytes"):
            row_indices = pc.list_parent_indices(batch["runs"]).to_numpy()
            start, size, anchor = (
                field.to_numpy() for field in batch["runs"].flatten().flatten()
            )
            yield _slice_segments(batch, row_indices, start, size + length - 1, anchor)

    runs = texts.mapInArrow(
        extract_runs,
        "order long, mark long, start long, size long, anchor long, echo boolean",
    )
    runs = storage.stage(runs, scratch_dir)
    anchor_counts = runs.groupBy("anchor").agg(
        F.sum(1 + F.col("echo").cast("int")).alias("times")
    )
    candidate_runs = runs.join(
        storage.stage(anchor_counts.filter(F.col("times") > 1), scratch_dir),
        "anchor",
        "left_semi",
    )
    runs_by_doc = candidate_runs.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_set(F.struct("start", "size", "anchor"))).alias("runs")
    )
    doc_segments = texts.withColumns(
        {"start": F.lit(0), "copies": F.lit(1).cast("long")}
    )
    return doc_segments.join(
        storage.stage(runs_by_doc, scratch_dir), DOC_KEY
    ).mapInArrow(fetch_segments, _SEGMENT_SCHEMA)


def _build_bounded_buckets(
    segments: DataFrame, length: int, bucket_bytes: int, scratch_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct segments in size-bounded buckets, and the spans of all segments that have a duplicate.

    Suffixes in oversized buckets are rebucketed by longer anchors. At full anchor length, all suffixes in a bucket
    share their first ``length`` bytes.
    """
    bounded_buckets = []
    duplicate_spans = []
    anchor_length = length // 3
    while True:
        segments = storage.stage(
            segments.withColumn("variant", F.xxhash64("bytes")), scratch_dir
        )
        span_aggs = [F.first(name).alias(name) for name in _SPAN_COLUMNS]
        distinct_segments = segments.filter(F.isnotnull("anchor")).groupBy(
            "anchor", "variant", "bytes"
        )
        distinct_segments = storage.stage(
            distinct_segments.agg(F.sum("copies").alias("copies"), *span_aggs),
            scratch_dir,
        )
        duplicate_spans.append(
            segments.join(
                distinct_segments.filter("copies > 1"),
                ["anchor", "variant"],
                "left_semi",
            ).select(_SPAN_COLUMNS)
        )
        duplicate_spans.append(
            segments.filter(F.isnull("anchor")).select(_SPAN_COLUMNS)
        )

        bucket_sizes = distinct_segments.groupBy("anchor").agg(
            F.sum(F.col("stop") - F.col("start")).alias("load")
        )
        oversized, num_oversized = corpus.stage_and_count(
            bucket_sizes.filter(F.col("load") > bucket_bytes), F.lit(True), scratch_dir
        )
        if not num_oversized or anchor_length == length:
            return reduce(
                DataFrame.unionByName, bounded_buckets, distinct_segments
            ), reduce(DataFrame.unionByName, duplicate_spans)
        bounded_buckets.append(distinct_segments.join(oversized, "anchor", "left_anti"))
        anchor_length = length - (length - anchor_length) // 6
        segments = distinct_segments.join(
            oversized, "anchor", "left_semi"
        ).sortWithinPartitions("anchor")
        segments = segments.mapInArrow(
            partial(_split_segments, length=length, anchor_length=anchor_length),
            _SEGMENT_SCHEMA,
        )


def _split_segments(
    batches: Iterable[pa.RecordBatch], length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Split segments and deduplicate them per batch. Rows with a null anchor record the spans of all duplicates."""
    for batch in split_batches(batches, "bytes", _CHUNK_BYTES):
        row_indices, start, size, anchor, _ = _find_runs(
            batch["bytes"], length, anchor_length
        )
        segments = _slice_segments(batch, row_indices, start, size + length - 1, anchor)
        codes = segments["bytes"].dictionary_encode().indices.to_numpy()
        copies = np.bincount(codes, segments["copies"].to_numpy()).astype(np.int64)
        yield _replace_columns(
            segments.take(np.unique(codes, return_index=True)[1]), copies=copies
        )

        is_duplicate = copies[codes] > 1
        offsets = group_offsets(2 * row_indices + is_duplicate)
        first = offsets[:-1][is_duplicate[offsets[:-1]]]
        last = offsets[1:][is_duplicate[offsets[:-1]]] - 1
        nulls = [None] * len(first)
        yield _replace_columns(
            segments.take(first),
            stop=segments["stop"].take(last),
            anchor=nulls,
            bytes=nulls,
        )


def _replace_columns(batch: pa.RecordBatch, **columns: object) -> pa.RecordBatch:
    return pa.record_batch(
        [columns.get(name, batch[name]) for name in batch.schema.names],
        schema=batch.schema,
    )


def _find_runs(column: pa.Array, length: int, anchor_length: int) -> Runs:
    """Find runs of consecutive suffixes that share an anchor. Each text is chunked independently of the others."""
    data, row_offsets = flatten_bytes(column)
    suffix_counts = np.maximum(np.diff(row_offsets) - length + 1, 0)
    chunk_counts = -(-suffix_counts // _CHUNK_BYTES)
    chunk_rows = np.repeat(np.arange(len(column)), chunk_counts)
    chunk_offsets = (
        expand_ranges(np.zeros_like(chunk_counts), chunk_counts) * _CHUNK_BYTES
    )
    starts = row_offsets[chunk_rows] + chunk_offsets
    counts = np.minimum(suffix_counts[chunk_rows] - chunk_offsets, _CHUNK_BYTES)

    results = [Runs(*np.empty((4, 0), np.int64), np.empty(0, bool))]
    for low, high in pairwise(group_offsets(starts // _CHUNK_BYTES)):
        buffer = data[starts[low] : starts[high - 1] + counts[high - 1] + length - 1]
        hashes = extend_window_hashes(
            mix64(np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1).copy()),
            8,
            anchor_length,
        )
        runs = find_anchored_runs(
            hashes,
            length - anchor_length + 1,
            starts[low:high] - starts[low],
            counts[low:high],
        )
        run_rows = chunk_rows[low + runs.sequence]
        results.append(
            runs._replace(
                sequence=run_rows,
                start=runs.start + starts[low] - row_offsets[run_rows],
            )
        )
    return Runs(*map(np.concatenate, zip(*results)))


def _slice_segments(
    batch: pa.RecordBatch,
    row_indices: np.ndarray,
    offset: np.ndarray,
    size: np.ndarray,
    anchor: np.ndarray,
) -> pa.RecordBatch:
    """Slice segments of ``size`` bytes at ``offset`` from the given rows, which may be documents or segments."""
    data, row_offsets = flatten_bytes(batch["bytes"])
    segment_bytes = to_binary_array(
        data[expand_ranges(row_offsets[row_indices] + offset, size)],
        counts_to_offsets(size),
    )
    start = batch["start"].to_numpy()[row_indices] + offset
    columns = [
        *batch.select(DOC_KEY).take(row_indices).columns,
        start,
        start + size,
        anchor,
        batch["copies"].take(row_indices),
        segment_bytes,
    ]
    return pa.record_batch(columns, [*_SPAN_COLUMNS, "anchor", "copies", "bytes"])


def _sort_buckets(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Suffix-sort one block of complete buckets at a time and yield repeated spans in segments that occur once."""
    for batch in rebatch_by_key(batches, "anchor"):
        bucket_offsets = group_offsets(batch["anchor"].to_numpy())
        block_offsets = bucket_offsets[
            group_offsets(
                flatten_bytes(batch["bytes"])[1][bucket_offsets[:-1]] // _BLOCK_BYTES
            )
        ]
        for low, high in pairwise(block_offsets):
            yield _find_repeated_spans(batch.slice(low, high - low), length)


def _find_repeated_spans(block: pa.RecordBatch, length: int) -> pa.RecordBatch:
    text, offsets = flatten_bytes(block["bytes"])
    suffix_counts = np.diff(offsets) - length + 1
    segment_indices = np.repeat(np.arange(len(block)), suffix_counts)
    suffixes = expand_ranges(offsets[:-1], suffix_counts)
    anchors = block["anchor"].to_numpy()
    ranks = suffix_ranks(
        text, suffixes, np.searchsorted(anchors, anchors)[segment_indices], length
    )

    copies = block["copies"].to_numpy()[segment_indices]
    is_repeated = (np.bincount(ranks, copies)[ranks] > 1) & (copies == 1)
    segment_indices = segment_indices[is_repeated]
    suffixes = suffixes[is_repeated]
    run_offsets = group_offsets(suffixes - np.arange(len(suffixes)))
    first = run_offsets[:-1]
    last = run_offsets[1:] - 1
    starts = (
        block["start"].to_numpy()[segment_indices] + suffixes - offsets[segment_indices]
    )
    return pa.record_batch(
        [
            *block.select(DOC_KEY).take(segment_indices[first]).columns,
            starts[first],
            starts[last] + length,
        ],
        _SPAN_COLUMNS,
    )


def _merge_spans(starts: Column, stops: Column) -> Column:
    """Merge overlapping and adjacent spans, given their independently sorted starts and stops."""
    merged_starts = F.filter(
        starts, lambda start, i: F.coalesce(F.get(stops, i - 1) < start, F.lit(True))
    )
    merged_stops = F.filter(
        stops, lambda stop, i: F.coalesce(stop < F.get(starts, i + 1), F.lit(True))
    )
    return F.zip_with(
        merged_starts,
        merged_stops,
        lambda start, stop: F.struct(start.alias("start"), stop.alias("stop")),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside the spans. ``array_join`` requires strings; the binary/string casts are lossless."""

    def concat_gaps(text_bytes: Column) -> Column:
        gap_starts = F.array_prepend(spans["stop"], 0)
        gap_stops = F.array_append(spans["start"], F.length(text_bytes))
        gaps = F.zip_with(
            gap_starts,
            gap_stops,
            lambda start, stop: F.substring(text_bytes, start + 1, stop - start).cast(
                "string"
            ),
        )
        return F.array_join(gaps, "").cast("binary")

    return F.transform(F.array(data), concat_gaps)[0]
