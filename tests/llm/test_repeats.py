import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from sitetally.llm import corpus, queries, repeats
from sitetally.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, suffix_ranks
from tests.llm.samples import (
    make_documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
    sorted_rows,
)


def brute_force_repeats(rows, length):
    """Yield each row's id, size, removed spans and remaining bytes by counting all `length`-byte substrings."""
    texts = [(row[1] or "").encode() for row in rows]
    substring_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for row, text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if substring_counts[text[i : i + length]] > 1:
                removal_mask[i : i + length] = b"x" * length
        remaining = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield row[0], len(text), [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], remaining


def assert_matches_brute_force(docs, length, **settings):
    actual = repeats.remove_repeats(docs, length, **settings).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in actual
    ]
    assert sorted_rows(actual) == sorted_rows(
        brute_force_repeats(docs.collect(), length)
    )


def test_difference_cover_generates_every_residue():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@pytest.mark.parametrize("depth", [42, 62, 63, 200, 1000])
def test_suffixes_with_long_common_prefixes_sort_by_bucket_and_text(depth):
    rng = np.random.default_rng(depth)
    text = np.tile(rng.choice([0, 255], 97).astype(np.uint8), 60)
    text[rng.integers(len(text), size=25)] = 128
    suffixes = np.flatnonzero(rng.random(len(text) - depth + 1) < 0.8)
    buckets = rng.integers(2, size=len(suffixes))
    keys = [
        (bucket, text[start : start + depth].tobytes())
        for bucket, start in zip(buckets, suffixes)
    ]
    expected_ranks = {
        key: rank for rank, key in reversed(list(enumerate(sorted(keys))))
    }
    assert suffix_ranks(text, suffixes, buckets, depth).tolist() == [
        expected_ranks[key] for key in keys
    ]


def test_injected_repeats_and_edge_case_rows_match_brute_force(spark):
    rng = random.Random(8)
    passage = random_text(rng, 80)
    long_text = random_text(rng, 25_000)
    at_threshold, below_threshold, split_text = (
        "".join(rng.choices("abcdef", k=size)) for size in (200, 199, 300)
    )
    texts = [
        *(f"{random_text(rng, 30)} {passage} {random_text(rng, 30)}" for _ in range(3)),
        *(
            f"{delimiter}{at_threshold}{delimiter}{below_threshold}{delimiter}"
            for delimiter in "12"
        ),
        f"{at_threshold}{at_threshold}",
        *(split_text, f"!{split_text[:150]}", f"{split_text[150:]}?"),
        *("z" * 200, "y" * 201, "xw" * 3000, random_text(rng, 12) * 9),
        *(f"{letter}{'한' * 70}" for letter in "éĩ"),
        *(long_text, apply_random_edits(rng, long_text[1000:], 200)),
    ]
    assert_matches_brute_force(
        make_documents(spark, [*texts, *edge_case_rows(rng)], clashing=True), 200
    )


def test_splitting_skewed_bucket_does_not_change_result(spark):
    rng = random.Random(9)
    shared_text = random_text(rng, 7)[:40]
    texts = [
        "".join([*rng.choices("ab", k=30), shared_text, *rng.choices("ab", k=30)])
        for _ in range(150)
    ]
    assert_matches_brute_force(
        make_documents(spark, [*texts, *("c" * size for size in range(55, 80))]),
        60,
        bucket_bytes=300,
    )


def test_empty_input(spark):
    assert repeats.remove_repeats(make_documents(spark, [])).collect() == []


def test_repeated_strings_job_hashes_remaining_bytes(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in brute_force_repeats(
            corpus.read_documents(spark, data_dir).collect(), 200
        )
    ]
    assert sorted_rows(
        queries.repeated_strings(spark, data_dir).collect()
    ) == sorted_rows(expected)
