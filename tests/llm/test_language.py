import random

import pytest
from pyspark.sql import functions as F

from sitetally.llm import corpus, language, queries, trigrams
from tests.llm.samples import make_documents, edge_case_rows, sorted_rows, random_words

# Two synthetic languages that share one word. They use real language codes so that top-level domains map to them.
ALPHABETS = {"de": "abcdef", "fr": "uvwxyz"}
SHARED = "mm"


def random_language_text(rng, lang, num_words=40):
    return " ".join(random_words(rng, num_words, ALPHABETS[lang]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, f"{random_language_text(random.Random(i), lang)} {SHARED}", lang)
        for lang in ALPHABETS
        for i in range(40)
    ]
    return trigrams.fit_text_model(make_documents(spark, rows))


def test_identifies_language_of_held_out_documents_and_pages(spark, sample):
    docs_df = corpus.read_documents(spark, sample)
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(2)) == 0
    fitted_model = trigrams.fit_text_model(
        docs_df.filter(~is_held_out), rows_per_language=30
    )
    doc_evidence_df = language.extract_document_evidence(
        docs_df.filter(is_held_out), F.col("lang")
    )
    page_evidence_df = language.extract_page_evidence(
        corpus.read_pages(spark, sample), F.regexp_extract("html", 'lang="(..)', 1)
    )
    predictions = language.identify_languages(
        doc_evidence_df.unionByName(page_evidence_df), fitted_model
    ).collect()
    assert sum(row.key == row.text_language for row in predictions) > 0.98 * len(
        predictions
    )
    assert sum(row.key == row.language for row in predictions) > 0.99 * len(predictions)


def test_context_resolves_ambiguous_text_without_overriding_clear_text(spark, model):
    rng = random.Random(2)
    rows = [
        (None, random_language_text(rng, lang), lang, f"www.{lang}site.com")
        for lang in ALPHABETS
        for _ in range(60)
    ]
    rows += [
        ("tie", SHARED, None, None),
        ("declared", SHARED, "fr", None),
        ("host", SHARED, None, "www.frsite.com"),
        ("domain", SHARED, None, "new.frsite.com"),
        ("other domain", SHARED, None, "new.desite.com"),
        ("suffix", SHARED, None, "lone.fr"),
        ("clear", random_language_text(rng, "de"), "fr", "www.frsite.com"),
        ("foreign", "совсем другой язык и другие буквы", "ru", "www.frsite.com"),
        ("digits", "12345 !!!", "fr", "www.frsite.com"),
    ]
    evidence_df = spark.createDataFrame(
        rows, "key string, text string, declared string, host string"
    )
    actual = {
        row.key: row
        for row in language.identify_languages(evidence_df, model).collect()
    }
    assert actual["tie"].confidence == pytest.approx(0.5, abs=0.03)
    for key in ("declared", "host", "domain", "suffix"):
        assert actual[key].language == "fr" and actual[key].confidence > 0.8
    assert actual["host"].confidence > actual["suffix"].confidence
    assert actual["other domain"].language == actual["clear"].language == "de"
    assert (
        actual["foreign"].language == actual["digits"].language == "und"
        and actual["digits"].confidence == 0
    )


def test_page_is_excluded_from_its_own_host_prior(spark, model):
    rows = [
        ("hosted", f"{SHARED} abc", None, "only.example"),
        ("bare", f"{SHARED} abc", None, None),
    ]
    evidence_df = spark.createDataFrame(
        rows, "key string, text string, declared string, host string"
    )
    first, second = language.identify_languages(evidence_df, model).collect()
    assert first.confidence == pytest.approx(second.confidence, abs=1e-9)


def test_extracts_evidence_from_html_and_url(spark):
    html = "<HTML class=x LANG='Fr-CA'><script>a='</p>'</script><nav>menu</nav><!-- note --><p>mot&nbsp;un<style>x"
    rows = [
        (1, "https://user@WWW.Example.co.uk:80/a?b", html),
        (2, "no address", "<html>"),
        (3, None, None),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    evidence_rows = language.extract_page_evidence(pages_df, pages_df.page_id).collect()
    actual = [(row.text.split(), row.declared, row.host) for row in evidence_rows]
    assert actual == [
        (["mot", "un"], "fr", "www.example.co.uk"),
        ([], None, None),
        ([], None, None),
    ]


def test_filter_keeps_only_identified_documents_and_scores_full_text(spark, model):
    rng = random.Random(3)
    duplicate_row = (3, random_language_text(rng, "de"), None, None)
    french_rows = [
        (
            1,
            f"{random_language_text(rng, 'de', 10_000)} {random_language_text(rng, 'fr', 40_000)}",
        ),
        (None, random_language_text(rng, "fr")),
    ]
    docs_df = make_documents(
        spark,
        [*french_rows, duplicate_row, duplicate_row, (3, SHARED), *edge_case_rows(rng)],
        clashing=True,
    )
    assert sorted_rows(
        language.filter_by_language(docs_df, model).collect()
    ) == sorted_rows(docs_df.collect()[:4])
    assert {
        row.doc_id
        for row in language.filter_by_language(
            docs_df, model, languages=["fr"]
        ).collect()
    } == {1, None}


def test_handles_empty_input_and_empty_training_set(spark):
    empty_model = trigrams.fit_text_model(make_documents(spark, []))
    assert empty_model.languages == ["und"]
    assert (
        language.filter_by_language(make_documents(spark, []), empty_model).collect()
        == []
    )
    assert (
        language.filter_by_language(
            make_documents(spark, ["some words"]), empty_model
        ).collect()
        == []
    )


def test_corpus_languages_labels_every_page_and_document(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    counts_df = queries.corpus_languages(spark, data_dir).agg(
        F.count("doc_id"), F.count("page_id"), F.count("confidence")
    )
    doc_count = corpus.read_documents(spark, data_dir).count()
    page_count = corpus.read_pages(spark, data_dir).count()
    assert tuple(counts_df.first()) == (doc_count, page_count, doc_count + page_count)
