import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sitetally.llm import corpus, mixing, queries
from tests.llm.samples import make_documents, edge_case_rows, random_text, sorted_rows


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}, {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            name: 2 * sizes[name]
            for name in weights
            if weights[name] * scale > 2 * sizes[name]
        }
        if not capped:
            return targets | {name: weight * scale for name, weight in weights.items()}
        targets |= capped
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def sum_by_group(rows, value_fn):
    totals = Counter()
    for row in rows:
        totals[row.source] += value_fn(row)
    return dict(totals)


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    sizes = [3, 50, 7, 7, 7, 120, 0, 31, 18, 64]
    rate = 0.3
    share_totals = Counter()
    for seed in range(3000):
        units = [
            {"id": i, "size": size, "copies": 0, "chance": rate}
            for i, size in enumerate(sizes)
        ]
        shares = {
            unit["id"]: unit["copies"] + unit["chance"]
            for unit in mixing._run_flight_phase(units, random.Random(seed))
        }
        assert sum(0 < share < 1 for share in shares.values()) <= 2
        assert sum(shares.values()) == pytest.approx(rate * len(sizes))
        assert sum(share * sizes[i] for i, share in shares.items()) == pytest.approx(
            rate * sum(sizes)
        )
        share_totals.update(shares)
    assert [total / 3000 for total in share_totals.values()] == pytest.approx(
        [rate] * len(sizes), abs=0.03
    )


def test_blocks_balance_word_and_document_counts_regardless_of_partitioning(spark):
    rng = random.Random(15)
    rows = [
        (i, random_text(rng, rng.randint(0, 40)), "en", rng.choice("aaabc"))
        for i in range(1500)
    ]

    def collect_plan(docs):
        settings = {"total": 0.6, "tolerance": 0.01, "block_rows": 20}
        return mixing.plan_mix(
            docs, lambda source: F.when(source != "c", 1), **settings
        ).collect()

    plan_rows = collect_plan(make_documents(spark, rows))
    assert sorted_rows(plan_rows) == sorted_rows(
        collect_plan(make_documents(spark, rows[::-1]).repartition(5))
    )
    assert all(row.taken == row.copies * row.size for row in plan_rows)
    sizes = sum_by_group(plan_rows, lambda row: row.size)
    counts = sum_by_group(plan_rows, lambda row: 1)
    targets = {"a": 0.3 * sum(sizes.values()), "b": 0.3 * sum(sizes.values()), "c": 0}
    assert sum_by_group(plan_rows, lambda row: row.taken) == pytest.approx(
        targets, abs=40
    )
    expected = {name: counts[name] * targets[name] / sizes[name] for name in targets}
    assert sum_by_group(plan_rows, lambda row: row.copies) == pytest.approx(
        expected, abs=2
    )


def test_mix_of_edge_case_rows_matches_planned_word_counts(spark):
    rng = random.Random(16)
    rows = [
        (
            i,
            random_text(rng, 900).replace(" ", " \x0b", 5),
            "en",
            rng.choice(["", "Z", "é", None]),
        )
        for i in range(20)
    ]
    docs = make_documents(
        spark, [*rows, (30, "", "en", "empty"), *edge_case_rows(rng)], clashing=True
    )
    plan = queries.standard_mix(docs)
    plan_rows, mixed = plan.collect(), mixing.apply_mix(docs, plan)
    targets = reference_targets(
        sum_by_group(docs.collect(), lambda row: len((row.text or "").split()))
    )
    assert len(plan_rows) == docs.count() and mixed.columns == docs.columns
    assert {row.source: row.target for row in plan_rows} == pytest.approx(targets)
    assert sum_by_group(plan_rows, lambda row: row.taken) == pytest.approx(
        targets, rel=0.002, abs=1
    )
    mixed = mixed.collect()
    word_counts = sum_by_group(mixed, lambda row: len((row.text or "").split()))
    assert word_counts | {"empty": 0} == sum_by_group(plan_rows, lambda row: row.taken)
    assert all(row.text is None or row.n_chars == len(row.text) for row in mixed)


def test_empty_input(spark):
    docs = make_documents(spark, [])
    assert mixing.apply_mix(docs, queries.standard_mix(docs)).collect() == []


def test_source_mix_job_meets_all_targets(spark, sample):
    rows = queries.source_mix(spark, sample).collect()
    sizes = sum_by_group(
        corpus.read_documents(spark, sample).collect(),
        lambda row: len(row.text.split()),
    )
    assert {row.source: row.source_size for row in rows} == sizes
    assert sum_by_group(rows, lambda row: row.taken) == pytest.approx(
        reference_targets(sizes), rel=0.002
    )
    assert all(0 <= row.taken <= 2 * row.size for row in rows)
