"""Recommended Spark session settings for the jobs. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Joins rely on adaptive query execution to size broadcasts and to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A stats page can be hundreds of kilobytes, so the default batch of 4096 rows would take over a gigabyte per task.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Recording a Python call site for every expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "shelfline", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``SETTINGS``; master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )
