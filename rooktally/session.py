"""Spark session setup for the CLI and tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Iterative jobs use more generated classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "rooktally", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``settings``.

    This is a convenience helper; the library works with any session. The master, resources and
    ``spark.checkpoint.dir`` are left to the cluster configuration.
    """
    config = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()
