import random
from collections import Counter

import pytest

from sitetally.llm import corpus, jaccard, queries
from tests.llm.samples import (
    make_documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
    similar_pairs,
    connected_components,
    sorted_rows,
    word_ngrams,
)


def assert_matches_brute_force(docs_df, result_df):
    rows = sorted(docs_df.collect(), key=lambda row: row.doc_id)
    pairs = similar_pairs([word_ngrams(row.text) for row in rows])
    roots = connected_components(len(rows), pairs)
    degrees = Counter(node for pair in pairs for node in pair)
    expected = [
        (row.doc_id, rows[root].doc_id, roots.count(root), degrees[i], root == i)
        for i, (row, root) in enumerate(zip(rows, roots))
    ]
    assert pairs and sorted_rows(
        result_df.drop(*corpus.DOC_KEY).collect()
    ) == sorted_rows(expected)


def test_runs_needed_increases_with_depth_and_recall():
    assert [jaccard.runs_needed(0.8, depth, 0.99) for depth in (1, 2, 6)] == [3, 5, 16]
    assert (
        jaccard.runs_needed(0.8, 2, 0.999) == 7
        and jaccard.runs_needed(1, 6, 0.999) == 1
    )


@pytest.mark.parametrize(
    "settings",
    [{}, {"bucket_sets": 6, "block_sets": 10}],
    ids=["small buckets", "tiles"],
)
def test_links_and_classes_match_brute_force(spark, settings):
    rng = random.Random(17)
    base_texts = [random_text(rng, size) for size in (2, 30, 60, 200, 200, 400)]
    texts = [
        apply_random_edits(
            rng,
            rng.choice(base_texts + base_texts[-1:] * 5),
            rng.choice([0, 1, 1, 2, 4, 8]),
        )
        for _ in range(250)
    ]
    chain_words = random_text(rng, 400).split()
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 300, 10)]
    docs_df = make_documents(
        spark,
        [
            *texts,
            base_texts[3].upper().replace(" ", "\n "),
            "la " * 50,
            "la " * 500,
            "",
            "",
        ],
    )
    assert_matches_brute_force(
        docs_df, jaccard.find_similar_documents(docs_df, **settings)
    )


def test_deduplicates_edge_case_rows_by_class_and_preserves_columns(spark):
    rng = random.Random(18)
    rows = edge_case_rows(rng)
    docs_df = make_documents(
        spark,
        [*rows, (None, rows[4][1]), (20_000, apply_random_edits(rng, rows[3][1], 50))],
        clashing=True,
    )
    classes_df = jaccard.find_similar_documents(docs_df)
    linked_docs = [
        (row.doc_id, row.class_id) for row in classes_df.collect() if row.n_links
    ]
    assert sorted_rows(linked_docs) == sorted_rows(
        [
            (10_003, 10_003),
            (20_000, 10_003),
            (10_004, 10_004),
            (None, 10_004),
            (10_005, 10_005),
            (10_005, 10_005),
        ]
    )
    assert sorted_rows(
        jaccard.deduplicate_by_class(docs_df, classes_df).collect()
    ) == sorted_rows(set(docs_df.collect()[:-2]))


def test_handles_empty_input_and_null_text(spark):
    assert jaccard.find_similar_documents(make_documents(spark, [])).collect() == []
    assert [
        row[2:]
        for row in jaccard.find_similar_documents(
            make_documents(spark, [None])
        ).collect()
    ] == [(0, 0, 1, 0, True)]


def test_near_duplicate_classes_match_brute_force_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    assert_matches_brute_force(
        corpus.read_documents(spark, data_dir),
        queries.near_duplicate_classes(spark, data_dir),
    )
