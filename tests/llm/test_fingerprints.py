import hashlib
import random

import pytest
from pyspark.sql import functions as F

from sitetally.llm.fingerprints import (
    fingerprint,
    tree_similarity,
    diff_paragraphs,
    merkle_tree,
)
from tests.llm.samples import make_documents, edge_case_rows, sorted_rows


def digest(node_type, content):
    return hashlib.sha256(f"{node_type}:{''.join(content)}".encode()).hexdigest()


def root_digest(text):
    sections = [
        [digest("text", line) for line in section.split("\n")]
        for section in (text or "").split("\n\n")
    ]
    return digest("sections", [digest("paragraphs", section) for section in sections])


def test_merkle_roots_are_equal_iff_texts_are_equal(spark):
    texts = [
        "a\nb",
        "a\n\nb",
        "a\n\n\nb",
        "b\na",
        "a\nb\n",
        "ab",
        digest("text", "a"),
        "a",
        "\n",
        "\n\n",
    ]
    docs_df = make_documents(
        spark, [*texts, *edge_case_rows(random.Random(10))], clashing=True
    )
    actual = fingerprint(docs_df).select("doc_id", "fingerprint").collect()
    assert sorted_rows(actual) == sorted_rows(
        (row.doc_id, root_digest(row.text)) for row in docs_df.collect()
    )
    assert len({row.fingerprint for row in actual}) == len(
        {row.text or "" for row in docs_df.collect()}
    )


def test_diff_locates_added_and_removed_paragraphs(spark):
    before_df = make_documents(
        spark, ["a\nb\n\nc\nd\n\ne", "same", "x\n\ny", (3, "gone"), (None, "one")]
    )
    after_df = make_documents(
        spark, ["a\nb\n\nc\nD\nd2\n\ne", "same", "y\n\nx", (4, None), (None, "two")]
    )
    assert sorted_rows(
        diff_paragraphs(fingerprint(before_df), fingerprint(after_df)).collect()
    ) == sorted_rows(
        [
            (0, "removed", 1, 1),
            (0, "added", 1, 1),
            (0, "added", 1, 2),
            (3, "removed", 0, 0),
            (4, "added", 0, 0),
        ]
    )


def test_tree_similarity_is_fraction_of_shared_text(spark):
    cases = [
        ("", "", 1),
        ("", "\n", 0),
        ("one", "two", 0),
        ("aaa\nb", "aaa\nc", 0.6),
        ("aaaa.bb", "aaaa.cc", 0.5),
    ]
    pairs_df = spark.createDataFrame(
        [case[:2] for case in cases], "one string, two string"
    )
    actual = pairs_df.select(
        tree_similarity(merkle_tree(F.col("one")), merkle_tree(F.col("two")))
    ).collect()
    assert [row[0] for row in actual] == pytest.approx([case[2] for case in cases])


def test_handles_empty_input(spark):
    empty_df = fingerprint(make_documents(spark, []))
    assert empty_df.collect() == diff_paragraphs(empty_df, empty_df).collect() == []
