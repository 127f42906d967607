"""Job entry points that run each corpus operator with production settings, given a session and a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitetally import storage
from sitetally.llm import (
    bpe,
    corpus,
    jaccard,
    language,
    lines,
    mixing,
    neighbours,
    passages,
    repeats,
    sharding,
    trigrams,
)

NUM_SHARDS = 256
SOURCE_WEIGHTS = (5, 2, 1)


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to 256 shard directories under ``<output_dir>/shards`` and return the shard assignments."""
    path = f"{storage.resolve_output_folder(spark, output_dir)}/shards"
    sharded = sharding.write_shards(
        corpus.read_documents(spark, data_dir), path, NUM_SHARDS
    )
    return sharded.select(
        "doc_id",
        "shard",
        F.octet_length(corpus.sanitize_text()).cast("long").alias("n_bytes"),
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page (``page_id``) and document (``doc_id``), training on labelled documents."""
    docs = corpus.read_documents(spark, data_dir)
    null_id = F.lit(None).cast("long")
    page_evidence = language.extract_page_evidence(
        corpus.read_pages(spark, data_dir), F.struct(null_id.alias("doc_id"), "page_id")
    )
    doc_evidence = language.extract_document_evidence(
        docs, F.struct("doc_id", null_id.alias("page_id"))
    )
    predictions = language.identify_languages(
        page_evidence.unionByName(doc_evidence), trigrams.fit_text_model(docs)
    )
    return predictions.select("key.*", "language", "confidence", "text_language")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and count the removed lines per document."""
    return lines.remove_repeated_lines(
        corpus.read_documents(spark, data_dir).select("doc_id", "text")
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 200-byte substrings, and the SHA-256 of the rest."""
    deduplicated = repeats.remove_repeats(corpus.read_documents(spark, data_dir))
    n_removed = (F.col("n_bytes") - F.length("kept")).alias("n_removed")
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        n_removed,
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that also occur in an earlier document."""
    return passages.remove_repeated_passages(corpus.read_documents(spark, data_dir))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and similar document count (Jaccard 0.8, five-word shingles)."""
    return jaccard.find_similar_documents(corpus.read_documents(spark, data_dir)).drop(
        *corpus.DOC_KEY
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    vectors = corpus.read_embeddings(spark, data_dir)
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 100 == 0)
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    encoded = bpe.encode(
        corpus.read_documents(spark, data_dir).select("doc_id", "text"), round_trip=True
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded.select("doc_id", "n_tokens", *digests)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that :func:`standard_mix` samples from each document."""
    plan = standard_mix(corpus.read_documents(spark, data_dir))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 1.5 times the corpus size, using each document at most twice.

    Weights cycle through 5, 2, 1 over the sources sorted by name.
    """

    def get_source_weight(source: Column) -> Column:
        source_idx = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.lit(list(SOURCE_WEIGHTS))[source_idx % len(SOURCE_WEIGHTS)]

    return mixing.plan_mix(docs, get_source_weight, total=1.5, most_repeats=2)
