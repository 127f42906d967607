"""Identify languages by combining four kinds of evidence with Bayes' rule.

    P(language | all)  ~  P(text | language) * P(declared language | language) * P(language | host)

The first factor comes from a :class:`TextModel`. The other two are estimated from the whole input by summing the
text-only probabilities ("votes"). Priors are smoothed hierarchically: host towards domain, domain towards top-level
domain (TLD), and TLD towards the corpus, with stronger smoothing for groups with fewer pages. To avoid double
counting, each level excludes the pages of the level below, and the host level excludes the page being classified.
"""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitetally import storage
from sitetally.llm import corpus
from sitetally.llm.trigrams import UNKNOWN, TextModel

# Country-code TLDs, grouped by the language that most of their sites use.
TLDS_BY_LANGUAGE = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe", "uy", "ve"),
    "fr": ("fr", "mc", "sn"),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}
_TLD_CONFIDENCE = 0.7
_DECLARATION_CONFIDENCE = 0.8
# Lower bound on priors, so that strong text evidence can always override the host prior.
_MIN_PRIOR = 1e-4

_BOILERPLATE_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)"
)
_MARKUP_PATTERN = r"<[^<>]*+>|&#?\w++;"
_HTML_LANG_PATTERN = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
)
_DOMAIN_PATTERN = r"[^.]+\.(?:(?:ac|co|com|edu|gov|net|or|org)\.(?=[a-z]{2}$))?[^.]+$"


def extract_page_evidence(pages: DataFrame, key: Column) -> DataFrame:
    """Extract the boilerplate-free ``text``, ``declared`` language and ``host`` from ``url`` and ``html``."""
    html = corpus.sanitize_text("html")
    return pages.select(
        key.alias("key"),
        F.regexp_replace(
            F.regexp_replace(html, _BOILERPLATE_PATTERN, " "), _MARKUP_PATTERN, " "
        ).alias("text"),
        F.nullif(
            F.lower(F.regexp_extract(html, _HTML_LANG_PATTERN, 1)), F.lit("")
        ).alias("declared"),
        F.lower(F.try_parse_url(F.col("url").cast("string"), F.lit("HOST"))).alias(
            "host"
        ),
    )


def extract_document_evidence(docs: DataFrame, key: Column) -> DataFrame:
    """Extract evidence from plain documents, with a null declared language and ``source`` as the host."""
    declared = F.lit(None).cast("string")
    host = F.col("source").cast("string")
    return docs.select(
        key.alias("key"), "text", declared.alias("declared"), host.alias("host")
    )


def identify_languages(
    evidence: DataFrame, model: TextModel, smoothing: float = 10.0
) -> DataFrame:
    """Return each row's ``key``, most likely ``language`` and its posterior probability as ``confidence``.

    ``text_language`` is the text-only prediction. Each level of the prior weights its parent as ``smoothing``
    pages. Text that matches no known language is labelled ``und``. Text that is null, empty or has no letters is
    ``und`` with confidence 0. A null or unparseable host or declaration is ignored. Ties are broken by the model's
    language order. Duplicate rows are each counted and each produce an output row. Other columns are ignored, and
    empty input returns an empty result.
    """
    language_codes = F.lit(model.languages)
    with corpus.workspace(evidence.sparkSession, "languages") as scratch_dir:
        scored = model.score(evidence.select("key", "text", "declared", "host"))
        is_known_or_null = F.col("declared").isNull() | F.col("declared").isin(
            model.languages
        )
        votes = F.transform(
            _softmax(F.col("evidence")),
            lambda prob: prob * F.col("has_letters").cast("int"),
        )
        scored = scored.withColumns(
            {
                "declared": F.when(is_known_or_null, F.col("declared")).otherwise(
                    UNKNOWN
                ),
                "votes": votes,
            }
        )
        scored = storage.stage(scored, scratch_dir)

        vote_sums = F.array(
            *(F.sum(F.col("votes")[i]) for i in range(len(model.languages)))
        ).alias("votes")
        votes_by_declared = {
            code: np.array(sums)
            for code, sums in scored.groupBy("declared").agg(vote_sums).collect()
        }
        corpus_prior = sum(
            votes_by_declared.values(),
            np.full(len(model.languages), smoothing / len(model.languages)),
        )
        corpus_prior /= corpus_prior.sum()
        hosts = storage.stage(
            _host_priors(scored, vote_sums, model.languages, corpus_prior, smoothing),
            scratch_dir,
        )

        prior = _smooth_distribution(
            F.col("host_votes"), F.col("votes"), F.col("parent"), smoothing
        )
        prior = F.when(F.col("host").isNull(), F.lit(corpus_prior.tolist())).otherwise(
            prior
        )
        declared_likelihood = _declaration_likelihoods(
            votes_by_declared, model.languages, smoothing
        )
        context_scores = F.zip_with(
            prior,
            declared_likelihood,
            lambda p, d: F.log(F.greatest(p, F.lit(_MIN_PRIOR)) * d),
        )
        posterior = _softmax(
            F.zip_with("evidence", context_scores, lambda text, context: text + context)
        )
        combined = scored.join(hosts, "host", "left").withColumn("posterior", posterior)

        def predict_language(probs_col: str) -> Column:
            top_language = F.element_at(
                language_codes,
                F.array_position(probs_col, F.array_max(probs_col)).cast("int"),
            )
            return F.when(F.col("has_letters"), top_language).otherwise(UNKNOWN)

        confidence = (
            F.when(F.col("has_letters"), F.array_max("posterior"))
            .otherwise(0.0)
            .alias("confidence")
        )
        output_cols = (
            predict_language("posterior").alias("language"),
            confidence,
            predict_language("votes").alias("text_language"),
        )
        return storage.stage(combined.select("key", *output_cols))


def filter_by_language(
    docs: DataFrame,
    model: TextModel,
    min_confidence: float = 0.8,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents identified with at least ``min_confidence`` as one of ``languages`` (default: any known one).

    All columns are preserved. Null and empty texts are dropped. Rows with the same id and text are kept or dropped
    together.
    """
    keyed_docs = corpus.select_with_key(docs, "text", "source")
    predictions = identify_languages(
        extract_document_evidence(keyed_docs, F.struct(*corpus.DOC_KEY)), model
    )
    is_allowed = (
        F.col("language") != UNKNOWN
        if languages is None
        else F.col("language").isin(list(languages))
    )
    accepted = predictions.filter(
        is_allowed & (F.col("confidence") >= min_confidence)
    ).select("key.*")
    return (
        corpus.select_with_key(docs, F.struct("*").alias("row"))
        .join(accepted, corpus.DOC_KEY, "left_semi")
        .select("row.*")
    )


def _host_priors(
    scored: DataFrame,
    vote_sums: Column,
    languages: list[str],
    corpus_prior: np.ndarray,
    smoothing: float,
) -> DataFrame:
    """Return each host's ``host_votes`` and its ``parent`` prior, estimated from the rest of its domain and TLD."""
    hosts = scored.filter(F.col("host").isNotNull()).groupBy("host").agg(vote_sums)
    domain = F.coalesce(F.regexp_substr("host", F.lit(_DOMAIN_PATTERN)), "host")
    hosts = hosts.withColumns(
        {"domain": domain, "suffix": F.substring_index("host", ".", -1)}
    )
    joined = hosts
    for level in ("domain", "suffix"):
        joined = joined.join(
            hosts.groupBy(level).agg(vote_sums.alias(f"{level}_votes")), level
        )

    prior = F.lit(corpus_prior.tolist())
    for code, one_hot in zip(languages, np.eye(len(languages))):
        if code in TLDS_BY_LANGUAGE:
            tld_prior = _TLD_CONFIDENCE * one_hot + (1 - _TLD_CONFIDENCE) * corpus_prior
            prior = F.when(
                F.col("suffix").isin(*TLDS_BY_LANGUAGE[code]), F.lit(tld_prior.tolist())
            ).otherwise(prior)
    prior = _smooth_distribution(
        F.col("suffix_votes"), F.col("domain_votes"), prior, smoothing
    )
    prior = _smooth_distribution(
        F.col("domain_votes"), F.col("votes"), prior, smoothing
    )
    return joined.select(
        "host", F.col("votes").alias("host_votes"), prior.alias("parent")
    )


def _declaration_likelihoods(
    votes: dict[str | None, np.ndarray], languages: list[str], smoothing: float
) -> Column:
    """Estimate P(declared language | language) from the corpus, with a prior that most declarations are correct."""
    n_languages = len(languages)
    counts = np.array([votes.get(code, np.zeros(n_languages)) for code in languages])
    counts += smoothing * (
        _DECLARATION_CONFIDENCE * np.eye(n_languages)
        + (1 - _DECLARATION_CONFIDENCE) / n_languages
    )
    likelihoods = F.array(*(F.lit(row) for row in counts / counts.sum(axis=0)))
    position = F.array_position(F.lit(languages), F.col("declared")).cast("int")
    return F.when(F.col("declared").isNull(), F.lit([1.0] * n_languages)).otherwise(
        F.element_at(likelihoods, position)
    )


def _smooth_distribution(
    votes: Column, excluded_votes: Column, parent_prior: Column, smoothing: float
) -> Column:
    """Return the language distribution of ``votes`` minus ``excluded_votes``, smoothed towards ``parent_prior``."""
    remaining_votes = F.zip_with(
        votes,
        excluded_votes,
        lambda total, excluded: F.greatest(total - excluded, F.lit(0.0)),
    )
    return _normalise(
        F.zip_with(
            remaining_votes,
            parent_prior,
            lambda observed, prior: observed + smoothing * prior,
        )
    )


def _softmax(logits: Column) -> Column:
    """Convert an array of log scores to probabilities."""
    return _normalise(
        F.zip_with(
            logits,
            F.array_repeat(F.array_max(logits), F.size(logits)),
            lambda x, x_max: F.exp(x - x_max),
        )
    )


def _normalise(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        return F.aggregate(
            values,
            F.lit(0.0),
            lambda acc, x: acc + x,
            lambda total: F.transform(values, lambda x: x / total),
        )

    return F.transform(F.array(weights), divide_by_sum)[0]
