"""Partition sizing for stages in which each task holds its partition of the events in memory."""

from __future__ import annotations

import math
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# A full event row takes about 1 KB in memory, roughly 30 times its size in Parquet.
EVENTS_PER_TASK = 200_000
# A session or user takes about 4 KB when exploded into six or so groups.
MEMBERS_PER_TASK = 50_000


def tasks_for_events(spark: SparkSession, events: int) -> int:
    """Return the session's shuffle partition count, increased if needed to stay within ``EVENTS_PER_TASK``.

    Adaptive query execution cannot do this: it only sees compressed sizes and never splits an aggregation's input.
    """
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(events / EVENTS_PER_TASK),
    )


def tasks_for_members(members: int) -> int:
    return math.ceil(members / MEMBERS_PER_TASK)


def session_with_parallelism(spark: SparkSession, tasks: int) -> SparkSession:
    """Create a session with the same configuration, but with scan and shuffle parallelism set to ``tasks``.

    Both settings can only be set per session, and the caller's session may be running other jobs.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Spark rejects changes to application-level settings; both sessions already share them.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    session.conf.set("spark.sql.files.minPartitionNum", tasks)
    session.conf.set("spark.sql.shuffle.partitions", tasks)
    return session
