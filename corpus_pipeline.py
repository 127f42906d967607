"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes a Spark session, the previous stage's documents, and the data directory. Its output is
checkpointed to Parquet, so losing an executor recomputes at most part of one stage. All stages except the last
preserve their input columns, regardless of name. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally import storage
from sitetally.llm import (
    bpe,
    corpus,
    jaccard,
    language,
    lines,
    mixing,
    queries,
    trigrams,
)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose language is confidently identified by a model trained on the ``lang`` labels.

    Null and empty texts are dropped. Unlabeled documents can pass, but the result is empty if no document
    is labeled. Duplicate rows are either all kept or all dropped.
    """
    return language.filter_by_language(docs, trigrams.fit_text_model(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and drop documents whose lines are all removed.

    Null and empty texts have no lines to remove and are kept. Duplicate rows are reduced to one.
    """
    return lines.keep_first_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate rows and keep the document with the smallest ID in each near-duplicate cluster.

    Null IDs sort last. Null and empty texts never match other documents and are kept.
    """
    return jaccard.deduplicate_by_class(docs, jaccard.find_similar_documents(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source, including null, reaches its target share of words."""
    return mixing.apply_mix(docs, queries.standard_mix(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ID, language, source and packed token IDs.

    ``round_trip`` indicates whether the tokens decode to the original text, treating null text as empty.
    """
    hashed_docs = docs.select(
        "doc_id",
        "lang",
        "source",
        "text",
        F.sha2(corpus.sanitize_text(), 256).alias("text_sha256"),
    )
    encoded = bpe.encode(hashed_docs, round_trip=True)
    return encoded.withColumn(
        "round_trip", F.sha2("decoded", 256) == F.col("text_sha256")
    ).drop("decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encode", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Only the final output is retained, in the shared directory."""
    docs = corpus.read_documents(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with storage.scratch_folder(spark, "pipeline") as scratch_dir:
        for _, stage in intermediate_stages:
            docs = storage.stage(stage(spark, docs, sf_dir), scratch_dir)
        return storage.stage(final_stage(spark, docs, sf_dir))
