"""Remove duplicate and near-duplicate lines from a corpus using only DataFrame functions.

Lines are compared as sets of character shingles. MinHash LSH generates candidates, exact Jaccard similarity verifies
them, and the first line of each connected component is kept. Lines and shingles are identified by 64-bit hashes,
and a character outside Unicode's Basic Multilingual Plane counts as two.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitetally import storage
from sitetally.llm import banding, corpus

_SHINGLES_PER_BIN = 2
_HASH_RANGE = 1 << 31
_PROBE_BYTES = 24


def remove_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and add ``n_lines`` and ``n_removed_lines``.

    ``options`` are passed to :func:`find_first_lines`. Blank lines are always kept and are not counted, so null and
    empty texts are unchanged. Rows are deduplicated by id and text. ``n_chars`` is updated, existing columns with the
    names of the two counts are replaced, and all others pass through. Empty input returns an empty result.
    """
    docs = docs.drop("n_lines", "n_removed_lines")
    return _rebuild_documents(docs, find_first_lines(docs, **options)).select(
        "row.*", "n_lines", "n_removed_lines"
    )


def keep_first_lines(docs: DataFrame, **options) -> DataFrame:
    """Like :func:`remove_repeated_lines`, but return only the input columns and drop documents that lose all lines."""
    rebuilt = _rebuild_documents(docs, find_first_lines(docs, **options))
    return rebuilt.filter(F.col("has_lines") | (F.col("n_removed_lines") == 0)).select(
        "row.*"
    )


def find_first_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle: int = 8,
    bands: int = 8,
    band_rows: int = 4,
) -> DataFrame:
    """Return, per document key, the zero-based indices (``kept``) of the lines that are first in their component.

    Lines are ordered by ``doc_id`` (null ids sort last, and a hash of the text breaks ties), then by position in the
    document. With the default bands, recall is about 98% for pairs just above 0.8 similarity and nearly 100% above
    0.9. Leading and trailing spaces are ignored, a line shorter than a shingle matches only exact duplicates, and
    lines are never truncated.
    """
    split_docs = corpus.select_with_key(
        docs, _split_lines(F.col("text")).alias("lines")
    )
    lines = split_docs.select(
        *corpus.DOC_KEY, F.posexplode_outer("lines").alias("number", "line")
    ).filter(_is_non_blank(F.col("line")))
    lines = lines.withColumn("line", F.trim("line")).withColumn(
        "unit", F.xxhash64("line")
    )

    with corpus.workspace(docs.sparkSession, "lines") as scratch_dir:
        first_seen = F.min(F.struct(*corpus.DOC_KEY, "number")).alias("first")
        distinct_lines = lines.groupBy("unit").agg(
            first_seen, F.count("*").alias("copies"), F.first("line").alias("line")
        )
        distinct_lines = corpus.stage_bucketed(distinct_lines, "unit", scratch_dir)
        signatures = compute_all_signatures(
            distinct_lines, shingle, bands, band_rows, scratch_dir
        )
        members = banding.find_candidate_buckets(signatures, scratch_dir)

        candidates = distinct_lines.join(
            members, "unit", "left_semi"
        ).withColumnRenamed("line", "content")
        candidates = storage.stage(candidates, scratch_dir)
        roots = banding.find_similar_components(
            members,
            candidates,
            partial(_hash_shingles, shingle=shingle),
            threshold,
            scratch_dir,
        )
        clustered = candidates.join(roots, "unit", "left").select(
            F.coalesce("root", "unit").alias("root"), "first"
        )
        kept_lines = (
            clustered.groupBy("root")
            .agg(F.min("first").alias("first"))
            .select("first.*")
        )
        kept_lines = kept_lines.union(
            distinct_lines.join(candidates, "unit", "left_anti").select("first.*")
        )
        return storage.stage(
            kept_lines.groupBy(*corpus.DOC_KEY).agg(
                F.collect_list("number").alias("kept")
            )
        )


def compute_all_signatures(
    lines: DataFrame, shingle: int, bands: int, band_rows: int, scratch_dir: str
) -> DataFrame:
    """Run :func:`compute_signatures` with hash pruning, then retry without it for lines left with too few hashes."""
    is_missing = F.col("bands").isNull()
    signatures, n_missing = corpus.stage_and_count(
        compute_signatures(lines, shingle, bands, band_rows), is_missing, scratch_dir
    )
    if not n_missing:
        return signatures
    retry_lines = lines.join(
        storage.stage(signatures.filter(is_missing).select("unit"), scratch_dir),
        "unit",
        "left_semi",
    )
    return signatures.filter(~is_missing).union(
        storage.stage(
            compute_signatures(retry_lines, shingle, bands, band_rows, False),
            scratch_dir,
        )
    )


def compute_signatures(
    lines: DataFrame,
    shingle: int,
    bands: int,
    band_rows: int,
    prune_hashes: bool = True,
) -> DataFrame:
    """Compute the LSH band hashes (``bands``) of each ``unit`` from its ``line``, using one-permutation MinHash.

    Each shingle is hashed once and binned by its hash modulo the bin count. Each bin keeps its minimum; an empty bin
    falls back to its neighbour, then to the minimum of its row. Since only minima matter, ``prune_hashes`` drops
    large hashes early, so a long line costs no more to aggregate than a short one. Repetitive lines may have few
    distinct hashes and are not pruned. If repetition goes undetected and fewer than half of a line's bins are
    filled, its ``bands`` are null.
    """
    bins = range(bands * band_rows)
    encoded = lines.select(
        "unit", "line", _encode_fixed_width(F.col("line")).alias("wide")
    )
    n_shingles = F.length("wide") / 2 - shingle + 1
    sample_size = _SHINGLES_PER_BIN * len(bins)
    fraction = F.when(
        (n_shingles > sample_size) & ~_is_repetitive(F.col("line")),
        sample_size / n_shingles,
    ).otherwise(1)
    encoded = encoded.withColumn(
        "limit",
        (fraction * _HASH_RANGE).cast("long") if prune_hashes else F.lit(_HASH_RANGE),
    )
    shingle_hash = F.xxhash64(
        F.substring("wide", F.col("start"), 2 * shingle)
    ).bitwiseAND(_HASH_RANGE - 1)
    # Always keep the first shingle so that a line with no hash below the limit still produces a row.
    hashes = encoded.withColumn(
        "start", F.explode(_shingle_starts(F.col("wide"), shingle))
    )
    hashes = hashes.filter(
        (shingle_hash < F.col("limit")) | (F.col("start") == 1)
    ).withColumn("hash", shingle_hash.cast("int"))
    hashes = hashes.withColumn(
        "bin",
        F.when(F.col("hash") < F.col("limit"), F.col("hash") % len(bins)).otherwise(-1),
    )

    min_exprs = (F.expr(f"min(hash) FILTER (WHERE bin = {i}) AS bin{i}") for i in bins)
    bin_minima = hashes.groupBy("unit").agg(F.min("limit").alias("limit"), *min_exprs)
    n_filled = F.expr(" + ".join(f"int(bin{i} IS NOT NULL)" for i in bins))
    is_valid = (F.col("limit") == _HASH_RANGE) | (2 * n_filled >= len(bins))
    rows = [
        [f"bin{i}" for i in bins[row * bands :][:bands]] for row in range(band_rows)
    ]
    fallbacks = {
        f"spare_{row[0]}": F.least(*row, F.lit(_HASH_RANGE - 1)) for row in rows
    }

    def hash_band(band: int) -> Column:
        return F.xxhash64(
            F.lit(band),
            *(F.coalesce(row[band], row[band - 1], f"spare_{row[0]}") for row in rows),
        )

    return bin_minima.withColumns(fallbacks).select(
        "unit", F.when(is_valid, F.array(*map(hash_band, range(bands)))).alias("bands")
    )


def _rebuild_documents(docs: DataFrame, kept_lines: DataFrame) -> DataFrame:
    df = corpus.deduplicate_rows(docs).join(kept_lines, corpus.DOC_KEY, "left")
    df = df.select(
        "row",
        F.coalesce("kept", F.array()).alias("kept"),
        _split_lines(F.col("row.text")).alias("lines"),
    )
    blank_indices = F.array_compact(
        F.transform("lines", lambda line, index: F.when(~_is_non_blank(line), index))
    )
    df = df.withColumn("staying", F.sort_array(F.concat("kept", blank_indices)))

    n_removed = (F.size("lines") - F.size("staying")).cast("long")
    deduped_text = F.array_join(
        F.transform("staying", lambda index: F.col("lines")[index]), "\n"
    )
    row = F.when(
        n_removed > 0, corpus.with_text(F.col("row"), deduped_text, docs.columns)
    ).otherwise(F.col("row"))
    count_cols = (n_removed + F.size("kept")).alias("n_lines"), n_removed.alias(
        "n_removed_lines"
    )
    return df.select(
        row.alias("row"), *count_cols, (F.size("kept") > 0).alias("has_lines")
    )


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n")


def _is_non_blank(line: Column) -> Column:
    """Check whether a line contains non-whitespace. Testing the first character usually avoids the regex."""
    return (F.ascii(line) > 32) | line.rlike(r"\S")


def _encode_fixed_width(line: Column) -> Column:
    """Encode as UTF-16 for constant-time shingle access; ``substring`` on a string rescans it from the start."""
    return F.encode(line, "UTF-16BE")


def _is_repetitive(line: Column) -> Column:
    """Check whether the last ``_PROBE_BYTES`` bytes of the line, or of its first half, also occur earlier in it."""
    line_bytes = line.cast("binary")

    def occurs_earlier(end: Column) -> Column:
        prefix = F.substring(line_bytes, 1, end - 1)
        probe = F.substring(line_bytes, end - (_PROBE_BYTES - 1), _PROBE_BYTES)
        return prefix.cast("string").contains(probe.cast("string"))

    return occurs_earlier((F.octet_length(line) / 2).cast("int")) | occurs_earlier(
        F.octet_length(line)
    )


def _shingle_starts(encoded: Column, shingle: int) -> Column:
    return F.sequence(
        F.lit(1), F.greatest(F.length(encoded) - 2 * shingle + 1, F.lit(1)), F.lit(2)
    )


def _hash_shingles(line: Column, shingle: int) -> Column:
    def hash_encoded(encoded: Column) -> Column:
        return F.transform(
            _shingle_starts(encoded, shingle),
            lambda start: F.xxhash64(F.substring(encoded, start, 2 * shingle)),
        )

    return F.transform(F.array(_encode_fixed_width(line)), hash_encoded)[0]
