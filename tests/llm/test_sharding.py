import random
from collections import Counter

import pytest

from sitetally.llm import sharding
from tests.llm.samples import make_documents, edge_case_rows, sorted_rows


def test_slots_are_evenly_distributed_across_shards():
    slot_counts = Counter(sharding.build_lookup_table(50, 5003))
    assert slot_counts.keys() == set(range(50)) and set(slot_counts.values()) == {
        100,
        101,
    }


def test_slot_counts_are_proportional_to_weights():
    slot_counts = Counter(sharding.build_lookup_table({3: 1, 7: 2, 9: 5}, 8009))
    assert [slot_counts[shard] for shard in (3, 7, 9)] == pytest.approx(
        [1001, 2002, 5006], abs=1
    )


def test_removing_shard_reassigns_few_other_slots():
    before = sharding.build_lookup_table(20)
    after = sharding.build_lookup_table(19)
    assert sum(
        old != new and old != 19 for old, new in zip(before, after)
    ) < 0.01 * len(before)


@pytest.mark.parametrize(
    "shards, size",
    [(4, 100), (0, 101), (200, 101), ({1: 0}, 101), (4, 1), (4, 2**31 - 1)],
)
def test_rejects_invalid_lookup_table_arguments(shards, size):
    with pytest.raises(ValueError):
        sharding.build_lookup_table(shards, size)


def test_assigns_shards_by_hash_slot_without_shuffle(spark):
    sharded_df = sharding.assign_shards(make_documents(spark, ["text"] * 300), 4, 101)
    lookup_table = sharding.build_lookup_table(4, 101)
    assert all(
        lookup_table[key % 101] == shard
        for key, shard in sharded_df.selectExpr("xxhash64(doc_id)", "shard").collect()
    )
    assert (
        "hashpartitioning"
        not in sharded_df._jdf.queryExecution().executedPlan().toString()
    )


def test_write_shards_preserves_edge_case_rows_and_all_columns(spark, tmp_path):
    docs = make_documents(spark, edge_case_rows(random.Random(1)), clashing=True)
    written_rows = sharding.write_shards(
        docs.withColumn("shard", docs.text), str(tmp_path / "shards"), 3, 101
    ).collect()
    assert sorted_rows(row[:-1] for row in written_rows) == sorted_rows(docs.collect())
    assert {f"shard={row.shard}" for row in written_rows} == {
        path.name for path in (tmp_path / "shards").glob("shard=*")
    }
    assert len({row.shard for row in written_rows if row.doc_id == 10_004}) == 1


def test_empty_input(spark, tmp_path):
    written_df = sharding.write_shards(
        make_documents(spark, []), str(tmp_path / "shards"), 3, 101
    )
    assert written_df.columns[-1] == "shard" and written_df.collect() == []
