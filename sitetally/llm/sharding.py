"""Assign documents to shards by consistent hashing, using a lookup table populated in weighted round-robin order.

Implements Eisenbud et al., "Maglev" (2016). Each shard gets almost exactly its share of the slots,
and adding or removing a shard moves few documents between the other shards.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 2_000_000


def build_lookup_table(
    shards: int | Mapping[int, float], size: int = TABLE_SIZE
) -> list[int]:
    """Return the shard that owns each slot. ``shards`` is a shard count or a mapping of shard id to weight.

    Each shard probes slots in the order offset, offset + skip, offset + 2 * skip and so on, which visits every
    slot because the size is prime. On each turn it claims the first free slot; the number of turns is
    proportional to its weight.
    """
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % factor == 0 for factor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(
            f"the table size must be a prime of at most {MAX_TABLE_SIZE}, not {size}"
        )
    if not 0 < len(weights) <= size or not all(
        0 < weight < math.inf for weight in weights.values()
    ):
        raise ValueError(
            f"there must be 1 to {size} shards, each with a positive weight"
        )

    next_slot = {shard: xxh64_intdigest(str(shard), seed=1) % size for shard in weights}
    skip = {
        shard: xxh64_intdigest(str(shard), seed=2) % (size - 1) + 1 for shard in weights
    }
    heap = sorted((1 / weight, shard) for shard, weight in weights.items())
    slot_to_shard: dict[int, int] = {}
    while len(slot_to_shard) < size:
        virtual_time, shard = heap[0]
        while next_slot[shard] in slot_to_shard:
            next_slot[shard] = (next_slot[shard] + skip[shard]) % size
        slot_to_shard[next_slot[shard]] = shard
        heapq.heapreplace(heap, (virtual_time + 1 / weights[shard], shard))
    return [slot_to_shard[slot] for slot in range(size)]


def assign_shards(
    docs: DataFrame, shards: int | Mapping[int, float], table_size: int = TABLE_SIZE
) -> DataFrame:
    """Add or replace the ``shard`` column without a shuffle.

    Rows are assigned by the hash of ``doc_id``, or of the text if the id is null, so duplicate rows share a shard
    and empty, null or long texts need no special handling. Empty input produces empty output.
    The broadcast table has ``table_size`` slots regardless of corpus size; use at least 100 slots per shard.
    """
    slot_to_shard = build_lookup_table(shards, table_size)
    slots = pa.table(
        {
            "slot": pa.array(range(table_size), pa.int64()),
            "owner": pa.array(slot_to_shard, pa.int32()),
        }
    )
    lookup = docs.sparkSession.createDataFrame(slots)
    shard_key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(
        F.xxhash64(F.col("doc_id").cast("long"))
    )
    with_slots = docs.drop("shard").select(
        F.struct("*").alias("row"), F.pmod(shard_key, F.lit(table_size)).alias("slot")
    )
    return with_slots.join(F.broadcast(lookup), "slot").select(
        "row.*", F.col("owner").alias("shard")
    )


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int | Mapping[int, float],
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Write the output of :func:`assign_shards` to a new path, partitioned by ``shard``, and read it back.

    Spark splits a shard that is too large for one task into several files.
    """
    sharded = assign_shards(docs, shards, table_size)
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)
