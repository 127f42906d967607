"""Report definition types used by the catalog."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitetally.functions import fields
from sitetally.plans.arguments import Arguments


class ActivityLevel(Enum):
    """The coarsest activity granularity from which a report can be built."""

    SESSIONS = auto()
    SESSIONS_AND_USERS = auto()
    EVENTS = auto()
    PAGES = auto()

    @property
    def single_events(self) -> bool:
        return self in (ActivityLevel.EVENTS, ActivityLevel.PAGES)


@dataclass(frozen=True)
class Breakdown:
    """A report's dimension columns and the transformation that derives them or filters the rows."""

    dims: tuple[str, ...] = ()
    prepare: Callable[[DataFrame], DataFrame] = lambda activity_df: activity_df


def visitor_type_breakdown(column: str, returning_label: str) -> Breakdown:
    def add_visitor_type(activity_df: DataFrame) -> DataFrame:
        return activity_df.withColumn(
            column, fields.visitor_type(F.col("first_session"), returning_label)
        )

    return Breakdown((column,), add_visitor_type)


@dataclass(frozen=True)
class Report:
    """A report table definition: ``build`` computes the table from activity rows and validated arguments.

    ``order`` lists the sort columns used for display; a leading '-' means descending.
    """

    name: str
    family: str
    parameters: tuple[str, ...]
    build: Callable[[DataFrame, Arguments], DataFrame]
    needs: ActivityLevel = ActivityLevel.SESSIONS_AND_USERS
    order: tuple[str, ...] = ()

    def in_order(self, df: DataFrame) -> DataFrame:
        sort_keys = [
            F.desc(name[1:]) if name.startswith("-") else F.asc(name)
            for name in self.order
        ]
        return df.orderBy(*sort_keys) if sort_keys else df
