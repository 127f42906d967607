"""Spark session setup for the CLI and local development."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression often takes longer than running the report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reports in a family share generated code. A suite would evict it from the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session; unspecified settings come from the cluster configuration.

    No job depends on the session's time zone or on ANSI mode, so neither is set.
    """
    builder = SparkSession.builder.appName("sitetally").config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
