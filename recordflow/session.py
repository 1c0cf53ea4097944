"""Build a Spark session with this library's default configuration.

Results do not depend on these defaults: every job also runs on an externally created session, in
any time zone.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression slows plan building tenfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, use the spark-submit setting."""
    builder = SparkSession.builder.appName("recordflow").config(
        map={**DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
