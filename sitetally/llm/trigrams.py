"""Language likelihood scoring using naive Bayes over the byte trigrams of lowercased words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitetally.llm.batches import flatten_bytes, to_list_array, split_batches
from sitetally.llm.corpus import sanitize_text

UNKNOWN = "und"

_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_SMOOTHING_WEIGHT = 0.05
_ROWS_PER_PART = 20
_CHUNK_BYTES = 1 << 17
# ASCII digits, punctuation and whitespace all map to 0, the word separator.
_LETTERS = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else 0 for byte in range(256)], np.uint32
)


@dataclass
class TextModel:
    """Log probabilities of hashed trigrams. The last language is :data:`UNKNOWN`, with a uniform distribution."""

    languages: list[str]
    weights: np.ndarray

    def score(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with ``evidence`` (the log likelihood per language) and ``has_letters``.

        Each byte appears in three trigrams, so the sums are divided by three. Texts are not truncated, and null
        is treated as empty.
        """
        weights = np.pad(self.weights / 3, ((0, 0), (0, 1)))

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "text"):
                scores = np.zeros((len(batch), len(weights)))
                for row_indices, starts, features in _extract_features(batch["text"]):
                    for lang_id, log_probs in enumerate(weights):
                        scores[row_indices, lang_id] += np.add.reduceat(
                            log_probs.take(features), starts, dtype=np.float64
                        )
                evidence = to_list_array(
                    scores.ravel(), np.arange(len(batch) + 1) * len(weights)
                )
                batch = batch.append_column("evidence", evidence)
                yield batch.append_column(
                    "has_letters", pa.array(scores[:, -1] < 0)
                ).drop_columns("text")

        score_schema = StructType.fromDDL("evidence array<double>, has_letters boolean")
        df = df.drop(*score_schema.names).withColumn("text", _pad_text())
        return df.mapInArrow(
            score_batches, StructType([*df.drop("text").schema, *score_schema])
        )


def fit_text_model(
    labelled_df: DataFrame, rows_per_language: int = 1_000, max_languages: int = 200
) -> TextModel:
    """Fit a model on ``text`` and ``lang``, sampling at most ``rows_per_language`` texts per language.

    Sampling is hash-based and therefore deterministic. Rows with a null text or label are ignored; if none remain,
    the model contains only :data:`UNKNOWN`. Only the ``max_languages`` most frequent labels are used.
    """
    sample_hash = F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53)
    df = labelled_df.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    counts = (
        df.filter(F.col("lang") != UNKNOWN)
        .groupBy("lang")
        .agg(F.approx_count_distinct("text").alias("texts"))
    )
    counts = dict(
        counts.orderBy(F.desc("texts"), "lang").limit(max_languages).collect()
    )
    languages = sorted(counts)
    feature_counts = np.zeros((len(languages) + 1, _NUM_FEATURES), np.float32)
    if languages:
        # Downsample first so the windows that enforce the row limit process little more than the final sample.
        lang_id = F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1
        fraction = F.get(
            F.lit([1.2 * rows_per_language / counts[name] for name in languages]),
            lang_id,
        )
        df = (
            df.filter(sample_hash < fraction)
            .select(lang_id.alias("language"), _pad_text().alias("text"))
            .distinct()
        )
        num_buckets = max(rows_per_language // _ROWS_PER_PART, 1)
        window = Window.partitionBy(
            "language", F.pmod(F.hash("text"), F.lit(num_buckets))
        ).orderBy(F.xxhash64("text"))
        sample_df = df.withColumn("place", F.row_number().over(window)).filter(
            F.col("place") <= rows_per_language // num_buckets
        )
        partial_counts_df = sample_df.mapInArrow(
            _count_features, "language long, feature long, times long"
        )
        totals = (
            partial_counts_df.groupBy("language", "feature")
            .agg(F.sum("times").alias("times"))
            .toArrow()
        )
        feature_counts[totals["language"].to_numpy(), totals["feature"].to_numpy()] = (
            totals["times"].to_numpy()
        )

    lang_totals = feature_counts.sum(axis=1, keepdims=True)
    data_weight = np.where(lang_totals > 0, 1 - _SMOOTHING_WEIGHT, 0).astype(np.float32)
    return TextModel(
        [*languages, UNKNOWN],
        np.log(
            data_weight * feature_counts / np.maximum(lang_totals, 1)
            + (1 - data_weight) / _NUM_FEATURES
        ),
    )


def _pad_text() -> Column:
    """Pad the text with spaces so any trigram spanning two texts contains consecutive separators."""
    return F.concat(F.lit(" "), sanitize_text(), F.lit(" "))


def _extract_features(
    column: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row indices, their start offsets and one feature per byte for each chunk of the column's bytes.

    Trigrams with consecutive separators map to the sentinel feature ``_NUM_FEATURES``, which is ignored.
    """
    data, offsets = flatten_bytes(pc.utf8_lower(column))
    for chunk_start in range(0, len(data) - 2, _CHUNK_BYTES):
        letters = _LETTERS.take(data[chunk_start : chunk_start + _CHUNK_BYTES + 2])
        bigrams = letters[:-1] << 8 | letters[1:]
        # Knuth's multiplicative hash.
        hashes = (bigrams[:-1] << 8 | letters[2:]) * np.uint32(2654435761) >> (
            32 - _FEATURE_BITS
        )
        features = np.where(
            (bigrams[:-1] > 0) & (bigrams[1:] > 0), hashes, _NUM_FEATURES
        ).astype(np.int64)
        row_indices = np.arange(
            np.searchsorted(offsets, chunk_start, "right") - 1,
            np.searchsorted(offsets, chunk_start + len(features)),
        )
        yield row_indices, np.maximum(offsets[row_indices] - chunk_start, 0), features


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        row_lang_ids = batch["language"].to_numpy().astype(np.int64)
        for row_indices, starts, features in _extract_features(batch["text"]):
            lang_ids = np.repeat(
                row_lang_ids[row_indices], np.diff(starts, append=len(features))
            )
            keys, counts = np.unique(
                (lang_ids * _NUM_FEATURES + features)[features < _NUM_FEATURES],
                return_counts=True,
            )
            yield pa.record_batch(
                [*np.divmod(keys, _NUM_FEATURES), counts],
                ["language", "feature", "times"],
            )
