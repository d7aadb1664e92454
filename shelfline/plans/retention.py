"""Stats history retention: roll expired days up into a monthly archive per app, then drop their partitions."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shelfline.feeds.catalog import get_daily_stats
from shelfline.functions.text import whole_number
from shelfline.operators.frames import union_by_name
from shelfline.operators.latest import aggregate_latest
from shelfline.plans.histories import import_stats
from shelfline.schemas import BIGINT, DATE, TEXT, struct_of
from shelfline.sources.lake import Lake
from shelfline.sources.tables import read_table
from shelfline.sources.versioned import DatedTable

_MONTH_END_COLUMNS = ["positive", "negative", "owners"]
_EXACT_SUM_TYPE = DecimalType(38)
# Mean ccu is stored as a sum and a count so that more days can be merged into a month incrementally.
APP_MONTH_SCHEMA = struct_of(
    appid=BIGINT,
    month_start=DATE,
    observed_days=BIGINT,
    last_date=DATE,
    ccu_sum=_EXACT_SUM_TYPE,
    ccu_days=BIGINT,
    ccu_max=BIGINT,
    low_price=BIGINT,
    positive=BIGINT,
    negative=BIGINT,
    owners=TEXT,
)


def _to_monthly_partials(stats: DataFrame) -> DataFrame:
    """Convert each app's daily stats into single-day partial aggregates in the monthly schema."""
    valid_ccu = F.when(F.col("ccu") >= 0, F.col("ccu")).alias("ccu_max")
    daily_df = get_daily_stats(
        stats, valid_ccu, whole_number("price").alias("low_price"), *_MONTH_END_COLUMNS
    )
    return daily_df.withColumns(
        {
            "month_start": F.trunc("snapshot_date", "month"),
            "observed_days": F.lit(1),
            "last_date": F.col("snapshot_date"),
            "ccu_sum": F.col("ccu_max").cast(_EXACT_SUM_TYPE),
            "ccu_days": F.isnotnull("ccu_max").cast("int"),
        }
    ).select(*APP_MONTH_SCHEMA.names)


def _merge_monthly_partials(partials_df: DataFrame) -> DataFrame:
    sum_aggs = {name: F.sum(name) for name in ("observed_days", "ccu_sum", "ccu_days")}
    min_max_aggs = {"ccu_max": F.max("ccu_max"), "low_price": F.min("low_price")}
    return aggregate_latest(
        partials_df, ["appid", "month_start"], ["last_date"], **sum_aggs, **min_max_aggs
    ).select(*APP_MONTH_SCHEMA.names)


def stats_archive(lake: Lake) -> DatedTable:
    """Return the monthly archive table, whose progress metadata lists the archived days."""
    return lake.dated("stats_archive", APP_MONTH_SCHEMA, "month_start")


def archive_old_days(lake: Lake, keep_days: int) -> list[dt.date]:
    """Archive and drop days outside the ``keep_days`` calendar days ending on the latest day; return the dropped days.

    The archive commits the newly archived dates atomically with their aggregates before the history drops
    them, so an interrupted run neither loses nor double-counts a day. Only the affected months are
    rewritten. An archived day is final: its late-arriving rows are dropped without being aggregated.
    """
    if keep_days < 1:
        raise ValueError("at least one day must be kept")
    history = lake.stats_history()
    archive = stats_archive(lake)
    days = history.days()
    expired_days = [day for day in days if (days[-1] - day).days >= keep_days]
    if days_to_archive := [
        day for day in expired_days if day.isoformat() not in archive.progress
    ]:
        months = {day.replace(day=1) for day in days_to_archive}
        merged_df = _merge_monthly_partials(
            archive.read_days(months).union(
                _to_monthly_partials(history.read_days(days_to_archive))
            )
        )
        archive.replace_days(
            merged_df, months, {day.isoformat(): "archived" for day in days_to_archive}
        )
    if expired_days:
        history.drop_days(expired_days)
    return expired_days


def monthly_figures(lake: Lake) -> DataFrame:
    """Return metrics per app, month and ``tier``: ``archive`` for archived days, ``daily`` for retained ones."""
    history = lake.stats_history()
    archive = stats_archive(lake)
    retained_df = history.read_days(
        day for day in history.days() if day.isoformat() not in archive.progress
    )
    tiers = {
        "archive": archive.read(),
        "daily": _merge_monthly_partials(_to_monthly_partials(retained_df)),
    }
    monthly_df = union_by_name(
        df.withColumn("tier", F.lit(tier)) for tier, df in tiers.items()
    )
    ccu_mean = F.try_divide(F.col("ccu_sum").cast("double"), "ccu_days").alias(
        "ccu_mean"
    )
    metric_columns = [
        "observed_days",
        "last_date",
        ccu_mean,
        "ccu_max",
        "low_price",
        *_MONTH_END_COLUMNS,
    ]
    return monthly_df.select("appid", "month_start", "tier", *metric_columns)


def stats_history_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the stats history, apply five-week and then four-week retention, and aggregate both tiers by app and month."""
    lake = Lake.scratch(spark)
    import_stats(read_table(spark, data_dir, "app_stats"), lake.stats_history())
    for keep_days in (35, 28):
        archive_old_days(lake, keep_days)
    return monthly_figures(lake)
