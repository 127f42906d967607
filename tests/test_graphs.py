"""Tests comparing PageRank and connected components with direct reference solutions."""

import random

import numpy as np
import pytest

from sitetally import storage
from sitetally.analyses import journeys, pages, sql
from sitetally.functions import clock
from sitetally.operators import navigation
from sitetally.operators.components import connected_components
from sitetally.operators.navigation import count_transitions, rank_pages
from sitetally.sources import tables
from tests.builders import event, write_tables
from tests.comparing import assert_same_rows, collect_rows, run_sql


def get_page_transitions(data_dir):
    return [row[:3] for row in run_sql(data_dir, sql.PAGE_TRANSITIONS)[1]]


def assert_ranks_match_linear_solution(rows, transitions):
    """Assert that the scores match the solution of the PageRank linear system."""
    index = {page: i for i, page in enumerate({source for source, _, _ in transitions})}
    counts = np.zeros((len(index), len(index)))
    views = dict.fromkeys(index, 0)
    for source, target, count in transitions:
        views[source] += count
        if target is not None:
            counts[index[target], index[source]] = count
    weights = np.linalg.solve(
        np.eye(len(index)) - 0.85 * counts / counts.sum(0).clip(1), np.ones(len(index))
    )
    assert sorted((row.page, row.views) for row in rows) == sorted(views.items())
    expected_scores = weights[[index[row.page] for row in rows]] / weights.sum()
    assert [row.score for row in rows] == pytest.approx(expected_scores, 1e-3)
    assert sum(row.score for row in rows) == pytest.approx(1 if rows else 0)


@pytest.mark.parametrize("tables_name", ["sample", "messy", "empty"])
def test_pagerank_converges_within_tolerance(spark, request, tables_name):
    data_dir = request.getfixturevalue(tables_name)
    assert_ranks_match_linear_solution(
        pages.page_flow_rank(spark, data_dir).collect(), get_page_transitions(data_dir)
    )


@pytest.mark.parametrize(
    "moves",
    [
        pytest.param([("a", None, 2), ("b", None, 1)], id="only exits"),
        pytest.param(
            [("a", "a", 9), ("a", None, 1), ("b", "a", 1)],
            id="a page that only reloads",
        ),
        pytest.param(
            [
                ("a", "b", 2),
                ("b", "a", 1),
                ("b", None, 1),
                ("c", "a", 1),
                ("d", None, 1),
            ],
            id="a closed pair",
        ),
    ],
)
def test_pagerank_handles_dangling_nodes_and_rank_sinks(spark, moves):
    transitions_df = spark.createDataFrame(
        moves, "from_page string, to_page string, moves long"
    )
    assert_ranks_match_linear_solution(rank_pages(transitions_df).collect(), moves)


def test_splitting_hub_links_into_chunks_preserves_all_edges(spark, monkeypatch):
    monkeypatch.setattr(navigation, "_LINKS_PER_PART", 4)
    transitions = [
        edge
        for n in range(1, 30)
        for edge in (("hub", f"/{n}", n), (f"/{n}", None if n % 5 else "hub", 1))
    ]
    transitions_df = spark.createDataFrame(
        transitions, "from_page string, to_page string, moves long"
    )
    assert_ranks_match_linear_solution(
        rank_pages(transitions_df).collect(), transitions
    )


@pytest.mark.parametrize("block", [1, 400 * clock.DAY])
def test_transition_counts_are_independent_of_block_length(spark, messy, block):
    assert_same_rows(
        collect_rows(count_transitions(tables.read_daily_events(spark, messy), block)),
        get_page_transitions(messy),
    )


def test_connected_components_on_long_chains_hubs_and_random_edges(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(10_000), 3000)
    chain = nodes[:1000]
    hub = nodes[1000:2000]
    other_nodes = nodes[2000:]
    edges = [
        *zip(chain, chain[1:]),
        *((hub[0], node) for node in hub),
        *(rng.choices(other_nodes, k=2) for _ in range(600)),
    ]

    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    with storage.scratch_folder(spark, "components") as scratch:
        roots = collect_rows(
            connected_components(
                spark.createDataFrame(edges, "a long, b long"), scratch
            )
        )
    assert_same_rows(
        roots,
        [
            (node, min(component))
            for node, component in components.items()
            if node != min(component)
        ],
    )


def test_identity_groups_distinguish_cookie_and_account_ids_and_ignore_empty_accounts(
    spark, tmp_path
):
    id_pairs = [("a", "b"), ("b", "c"), ("d", ""), ("e", ""), ("f", "c"), (None, "b")]
    data_dir = write_tables(
        tmp_path,
        events_daily=[
            event("2025-01-01", cookie_id, user_id=account_id)
            for cookie_id, account_id in id_pairs
        ],
    )
    expected = [
        ("a", "a", 1, 1),
        ("b", "b", 2, 1),
        ("d", "d", 1, 0),
        ("e", "e", 1, 0),
        ("f", "b", 2, 1),
    ]
    assert (
        sorted(collect_rows(journeys.visitor_identity_groups(spark, data_dir)))
        == expected
    )
