import random

from sitetally.llm import corpus, passages, queries
from tests.llm.samples import (
    make_documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
    similar_pairs,
    connected_components,
    word_ngrams,
)


def brute_force_removed_positions(rows):
    """Return the texts and the word positions to remove, both keyed by document id.

    A word is removed if it is in a near-duplicate paragraph or an exact duplicate
    50-word window that first occurs in a document with a smaller id.
    """
    texts = {row.doc_id: row.text for row in sorted(rows, key=lambda row: row.doc_id)}
    removed, first_doc_by_window, paragraphs = (
        {doc_id: set() for doc_id in texts},
        {},
        [],
    )
    for doc_id, text in texts.items():
        words, start = text.lower().split(), 0
        for i in range(len(words) - 49):
            if (
                first_doc_by_window.setdefault(tuple(words[i : i + 50]), doc_id)
                < doc_id
            ):
                removed[doc_id].update(range(i, i + 50))
        for line in text.split("\n"):
            word_count = len(line.split())
            paragraphs += [
                (doc_id, range(start, start + word_count), word_ngrams(line))
            ] * (word_count >= 50)
            start += word_count
    roots = connected_components(
        len(paragraphs), similar_pairs([ngrams for *_, ngrams in paragraphs])
    )
    for (doc_id, positions, _), root in zip(paragraphs, roots):
        removed[doc_id].update(positions if paragraphs[root][0] < doc_id else ())
    return texts, removed


def assert_matches_brute_force(docs, result):
    texts, removed = brute_force_removed_positions(docs.collect())
    rows = result.collect()
    assert len(rows) == len(texts) and any(removed.values())
    for row in rows:
        assert {
            i for start, stop in row.removed for i in range(start, stop)
        } == removed[row.doc_id]
        assert row.n_removed_words == len(removed[row.doc_id]) <= row.n_shared_words
        words = texts[row.doc_id].split()
        assert row.text.split() == [
            word for i, word in enumerate(words) if i not in removed[row.doc_id]
        ]
        assert removed[row.doc_id] or row.text == texts[row.doc_id]


def test_exact_edited_and_embedded_passages_match_brute_force(spark):
    rng = random.Random(13)
    base_passages = [random_text(rng, size) for size in (49, 50, 51, 70, 90, 150)] + [
        "\n".join(random_text(rng, 20) for _ in "abc")
    ]

    def random_passage():
        passage = apply_random_edits(
            rng, rng.choice(base_passages), rng.choice([0, 0, 1, 2, 8])
        )
        return rng.choice(
            [passage, passage.title(), random_text(rng, 60)]
        ) + rng.choice([" ", "\n", "\n", "\n\n"])

    texts = [
        "".join(random_passage() for _ in range(rng.randint(1, 4))) for _ in range(120)
    ]
    docs = make_documents(spark, [*texts, *["la " * 3000] * 2])
    assert_matches_brute_force(docs, passages.remove_repeated_passages(docs))


def test_edge_case_rows(spark):
    rng = random.Random(14)
    rows = edge_case_rows(rng)
    passage = random_text(rng, 60)
    prefix = random_text(rng, 40)
    injected_rows = [
        (1, passage),
        (2, f"{prefix} {passage} right"),
        (None, f"above\n{passage}\nbelow"),
        (20_000, rows[3][1]),
    ]
    actual = passages.remove_repeated_passages(
        make_documents(spark, [*injected_rows, *rows], clashing=True)
    ).collect()
    docs_with_shared_words = {
        row.doc_id: (row.text, row.n_removed_words)
        for row in actual
        if row.n_shared_words
    }
    assert docs_with_shared_words == {
        1: (passage, 0),
        2: (f"{prefix} right", 60),
        None: ("above\nbelow", 60),
        10_003: (rows[3][1], 0),
        20_000: ("", 30_000),
    }
    unchanged_texts = sorted(row.text for row in actual if not row.n_shared_words)
    assert unchanged_texts == sorted(row[1] or "" for row in rows if row[0] != 10_003)


def test_empty_input_and_short_documents(spark):
    assert passages.remove_repeated_passages(make_documents(spark, [])).collect() == []
    assert [
        row.text
        for row in passages.remove_repeated_passages(
            make_documents(spark, ["a", "a"])
        ).collect()
    ] == ["a", "a"]


def test_deduplicated_passages_job_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    assert_matches_brute_force(
        corpus.read_documents(spark, data_dir),
        queries.deduplicated_passages(spark, data_dir),
    )
