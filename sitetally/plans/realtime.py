"""The five near-real-time reports over today's intraday shard, shared by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitetally import storage
from sitetally.functions.clock import Grain
from sitetally.operators import live
from sitetally.plans.arguments import Arguments
from sitetally.plans.report import Breakdown, Report, visitor_type_breakdown

# The country whose regions the live map shows.
HOME_COUNTRY = "South Korea"


@dataclass(frozen=True)
class Panel:
    """A near-real-time report built in three steps: :meth:`bucketed`, :meth:`count` and :meth:`finish`.

    It computes either the standard traffic ``measures`` or a custom ``counting`` aggregation over
    the bucketed rows and grouping keys. An ``hourly`` panel takes no interval and labels its rows HH00 to HH59.
    """

    name: str
    measures: tuple[str, ...] = ()
    by: Breakdown = Breakdown()
    then_by: tuple[str, ...] = ()
    counting: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None
    hourly: bool = False

    @property
    def keys(self) -> tuple[str, ...]:
        return ("bucket", *self.by.dims)

    def bucketed(self, activity_df: DataFrame, minutes: int | None) -> DataFrame:
        return live.with_bucket(
            self.by.prepare(activity_df), 60 if self.hourly else minutes
        )

    def count(self, bucketed_df: DataFrame) -> DataFrame:
        if self.counting:
            return self.counting(bucketed_df, self.keys)
        return live.count_traffic(bucketed_df, self.keys, self.measures)

    def finish(self, counts_df: DataFrame, minutes: int | None) -> DataFrame:
        labels = (
            Grain.HOUR.labels("bucket", "bucket")
            if self.hourly
            else live.interval_labels(minutes)
        )
        return live.drop_latest_bucket(counts_df).select(*labels, "*").drop("bucket")

    def build(
        self,
        activity_df: DataFrame,
        arguments: Arguments,
        staging_dir: str | None = None,
    ) -> DataFrame:
        counts_df = storage.stage(
            self.count(self.bucketed(activity_df, arguments.minutes)), staging_dir
        )
        return self.finish(counts_df, arguments.minutes)

    @property
    def report(self) -> Report:
        parameters = () if self.hourly else ("minutes",)
        return Report(
            self.name,
            "real",
            parameters,
            self.build,
            order=("-fromTIME", *self.then_by),
        )


_HOME_REGION = Breakdown(
    ("region",),
    lambda activity_df: activity_df.filter(F.col("country") == HOME_COUNTRY),
)
_VISITOR_TYPE = visitor_type_breakdown("newVSreturn", "Return")

DASHBOARD = Panel("REAL_dashboard", ("AU", "PAGE_VIEW", "SESSIONS"), hourly=True)
DEVICE = Panel(
    "REAL_device", ("AU",), Breakdown(("category",)), then_by=("-AU", "category")
)
REGION = Panel("REAL_region", ("AU",), _HOME_REGION, then_by=("-AU", "region"))
SESSION = Panel("REAL_session", ("SESSIONS",))
VISITOR = Panel(
    "REAL_visitor",
    by=_VISITOR_TYPE,
    then_by=("newVSreturn",),
    counting=live.count_visits,
)
CONVERSIONS = replace(VISITOR, name="REAL_conversions", counting=live.count_conversions)

PANELS = {panel.name: panel for panel in (DASHBOARD, DEVICE, REGION, SESSION, VISITOR)}
REALTIME_REPORTS = tuple(panel.report for panel in PANELS.values())
