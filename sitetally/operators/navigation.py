"""Page-to-page transitions within sessions, and PageRank over the resulting graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from sitetally import storage
from sitetally.functions import clock
from sitetally.operators.sessions import is_page_view, to_session_events

_LINKS_PER_PART = 100_000


def count_transitions(events: DataFrame, block: int = clock.MINUTE) -> DataFrame:
    """Count transitions from ``from_page`` to ``to_page``; a null ``to_page`` represents an exit.

    Page views are deduplicated on session, timestamp and page. Timestamp ties are broken by page.

    To avoid sorting an entire session, views are ordered within time blocks. Only each block's last
    view enters a second window, which pairs it with the first page of the session's next block. The
    result does not depend on ``block``.
    """
    block_window = Window.partitionBy("session_id", "block").orderBy(
        "event_timestamp", "page"
    )
    page_views = (
        to_session_events(events)
        .filter(is_page_view())
        .select("session_id", "event_timestamp", "page")
        .distinct()
        .withColumn(
            "block",
            clock.bucket_number(clock.clamp_timestamp("event_timestamp"), block),
        )
        .withColumns(
            {
                "to_page": F.lead("page").over(block_window),
                "first_page": F.first("page").over(block_window),
            }
        )
    )
    within_block = page_views.filter(F.col("to_page").isNotNull())
    cross_block = page_views.filter(F.col("to_page").isNull()).withColumn(
        "to_page",
        F.lead("first_page").over(Window.partitionBy("session_id").orderBy("block")),
    )
    transitions = within_block.unionByName(cross_block).withColumnRenamed(
        "page", "from_page"
    )
    return transitions.groupBy("from_page", "to_page").agg(F.count("*").alias("moves"))


def rank_pages(
    transitions: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each page's weighted PageRank (``score``) from the output of :func:`count_transitions`.

    With probability ``damping`` the random walk follows an outgoing transition. Otherwise, and always
    from a dangling page (one with only exits), it teleports to a random page. ``tolerance`` bounds each
    score's relative error, so long-tail pages are as accurate as the home page.

    Self-loops would slow convergence, so the iteration only follows steps that leave a page. The result
    is then multiplied by the expected number of consecutive steps on each page (``stay``).
    """
    if not (0 <= damping < 1 and 0 < tolerance < 1):
        raise ValueError(
            "damping must be from 0 to below 1, and tolerance between 0 and 1"
        )
    with storage.scratch_folder(transitions.sparkSession, "rank") as scratch_dir:
        transitions = storage.stage(transitions, scratch_dir)
        pages = storage.stage(_index_pages(transitions, damping), scratch_dir)
        with storage.cached(
            _build_transition_edges(transitions, pages, damping)
        ) as edges:
            flow = _run_power_iteration(pages, edges, tolerance, scratch_dir)
        weights = pages.join(flow, "id").select(
            "page", (F.col("flow") * F.col("stay")).alias("weight"), "views"
        )
        total_weight = weights.select(F.sum("weight")).scalar()
        return storage.stage(
            weights.select(
                "page", (F.col("weight") / total_weight).alias("score"), "views"
            )
        )


def _index_pages(transitions: DataFrame, damping: float) -> DataFrame:
    outgoing_count = F.sum(F.when(F.col("to_page").isNotNull(), F.col("moves")))
    self_loop_count = F.sum(
        F.when(F.col("to_page") == F.col("from_page"), F.col("moves"))
    )
    expected_steps = 1 / (
        1 - damping * F.coalesce(self_loop_count / outgoing_count, F.lit(0.0))
    )
    num_salts = F.ceil(F.count("*") / _LINKS_PER_PART)
    return (
        transitions.groupBy(F.col("from_page").alias("page"))
        .agg(
            F.sum("moves").alias("views"),
            outgoing_count.alias("onward"),
            expected_steps.alias("stay"),
            num_salts.alias("parts"),
        )
        .withColumn("id", F.monotonically_increasing_id())
    )


def _build_transition_edges(
    transitions: DataFrame, pages: DataFrame, damping: float
) -> DataFrame:
    """Build edges weighted by the probability that a walk leaving page ``id`` follows a transition to ``target``.

    Edges are partitioned and sorted by the join key used in every iteration. The edges of a page with a
    high out-degree are salted across several ``part`` values.
    """
    num_partitions = int(
        transitions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    probability = damping * F.col("stay") * F.col("moves") / F.col("onward")
    return (
        transitions.filter(F.col("to_page") != F.col("from_page"))
        .join(pages.withColumnRenamed("page", "from_page"), "from_page")
        .join(
            pages.select(F.col("page").alias("to_page"), F.col("id").alias("target")),
            "to_page",
        )
        .select(
            "id",
            F.pmod(F.xxhash64("target"), "parts").alias("part"),
            "target",
            probability.alias("chance"),
        )
        .repartition(num_partitions, "id", "part")
        .sortWithinPartitions("id", "part")
    )


def _run_power_iteration(
    pages: DataFrame, edges: DataFrame, tolerance: float, scratch_dir: str
) -> DataFrame:
    """Compute each page's share of all departures (``flow``) by power iteration.

    If no page's flow changes by more than a fraction f of its teleport mass, every flow is within f of
    its limit, up to a common scale factor; normalising to a sum of 1 at most doubles that error. Each
    page's flow is replicated across its salt values, so the edges are not reshuffled.
    """
    num_pages = max(pages.count(), 1)
    teleport_mass = 1 / num_pages
    inflow = F.sum("inflow").alias("inflow")
    delta = F.abs(F.sum("inflow") - F.sum("before")).alias("change")
    num_salts = F.max("parts").alias("parts")
    salt = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    metrics = [F.sum("inflow").alias("moved"), F.max("change").alias("change")]
    state = pages.selectExpr("id", "0D AS inflow", "parts")
    while True:
        outflows = state.select(
            "id", (F.col("inflow") + teleport_mass).alias("flow"), salt.alias("part")
        )
        contributions = edges.join(outflows, ["id", "part"])
        contributions = contributions.selectExpr(
            "target AS id", "flow * chance AS inflow", "0D AS before", "1L AS parts"
        )
        next_state = contributions.union(
            state.selectExpr("id", "0D", "inflow", "parts")
        )
        next_state = next_state.groupBy("id").agg(inflow, delta, num_salts)
        observation = Observation()
        state = storage.stage(
            next_state.observe(observation, *metrics).drop("change"), scratch_dir
        )
        if (observation.get["change"] or 0.0) <= teleport_mass * tolerance / (
            2 + tolerance
        ):
            return state.select("id", (F.col("inflow") + teleport_mass).alias("flow"))
        teleport_mass = (1 - observation.get["moved"]) / num_pages
