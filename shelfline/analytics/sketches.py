"""Approximate aggregations over the full stats history using fixed-size, mergeable sketches."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.feeds.catalog import get_daily_stats
from shelfline.functions.dates import week_start
from shelfline.sources.lake import Lake
from shelfline.sources.tables import Tables, read_table

# 2^14 registers give a HyperLogLog sketch a standard error of 0.8 percent.
_REGISTER_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / _ACCURACY.
_ACCURACY = 10_000


def daily_summaries(stats: DataFrame) -> DataFrame:
    """Return each day's row count and HyperLogLog sketches of its apps, developers and publishers."""
    columns = {
        "app": F.col("appid"),
        **{name: F.nullif(name, F.lit("")) for name in ("developer", "publisher")},
    }
    sketches = [
        F.hll_sketch_agg(column, _REGISTER_BITS).alias(f"{name}_sketch")
        for name, column in columns.items()
    ]
    return stats.groupBy("snapshot_date").agg(
        F.count("*").alias("row_count"), *sketches
    )


def estimate_distinct_counts(summaries: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct counts per week and for the full history (period ``all``)."""
    aggregations = [F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count")] + [
        F.hll_sketch_estimate(F.hll_union_agg(f"{name}_sketch")).alias(f"{name}_count")
        for name in ("app", "developer", "publisher")
    ]
    weekly = summaries.groupBy(
        week_start("snapshot_date").cast("string").alias("period")
    ).agg(*aggregations)
    return weekly.union(summaries.agg(F.lit("all"), *aggregations))


def estimate_playtime_quantiles(stats: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of positive values per day and metric."""
    metrics = ["average_2weeks", "average_forever", "ccu"]
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    values = (
        get_daily_stats(stats, *metrics)
        .unpivot("snapshot_date", metrics, "metric", "value")
        .filter("value > 0")
    )
    estimates = F.percentile_approx("value", list(quantiles.values()), _ACCURACY)
    return values.groupBy("snapshot_date", "metric").agg(
        F.count("*").alias("value_count"),
        *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
    )


def find_frequent_publishers(stats: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find publishers with at least ``min_share`` of the rows, using one frequent-items sketch per task.

    The threshold is 10% below ``min_share``. This margin exceeds the sketch's error bound, avoiding false negatives.
    """
    threshold = 0.9 * min_share
    max_tracked = math.ceil(100 / min_share)
    top_k = F.call_function(
        "approx_top_k",
        F.col("publisher"),
        F.lit(math.ceil(2 / min_share)),
        F.lit(max_tracked),
    )
    summary = stats.filter(F.col("publisher") != "").agg(
        top_k.alias("leaders"), F.count("*").alias("total_rows")
    )
    estimates = summary.select(
        F.inline("leaders").alias("publisher", "row_estimate"), "total_rows"
    )
    return estimates.filter(F.col("row_estimate") >= threshold * F.col("total_rows"))


def approx_weekly_distinct_counts(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Write daily sketches, then use them to estimate distinct app, developer and publisher counts."""
    summaries = daily_summaries(read_table(spark, data_dir, "app_stats"))
    return estimate_distinct_counts(
        Lake.scratch(spark).overwrite("daily_summaries", summaries)
    )


def approx_playtime_quantiles(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Estimate the daily distribution of playtime and concurrent players across the catalog."""
    return estimate_playtime_quantiles(read_table(spark, data_dir, "app_stats"))


def approx_heavy_publishers(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Find the most frequent publishers (heavy hitters) in the stats history, with estimated row counts."""
    return find_frequent_publishers(read_table(spark, data_dir, "app_stats"))
