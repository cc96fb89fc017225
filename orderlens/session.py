"""Spark session settings the jobs are designed for.

Adaptive query execution re-plans joins and coalesces shuffle partitions at
run time, and its skew-join handling splits the partitions of hot keys (one
seller holds about a tenth of all lines; one person many orders). Timestamps
are zone-less, so the session time zone is pinned to UTC for stable month and
day boundaries.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def get_spark(app_name: str = "orderlens", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings (``conf`` overrides them)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
