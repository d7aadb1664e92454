"""Run the daily stats job and reload individual crawls into the stats history."""

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.feeds.stats_pages import CRAWL_KEY, CrawlRule
from shelfline.functions.dates import dated_table_name, dated_table_name_column
from shelfline.operators.concurrency import run_concurrently
from shelfline.operators.frames import distinct_days, empty_frame, union_by_name
from shelfline.plans.app_lists import write_lists
from shelfline.plans.histories import (
    import_stats,
    is_decoded,
    reload_landed_crawls,
    ingest_new_crawls,
)
from shelfline.schemas import BIGINT, DATE, STATS_FIELDS, struct_of
from shelfline.sources.lake import Lake
from shelfline.sources.snapshots import log_row_count
from shelfline.sources.tables import read_table, read_tables
from shelfline.sources.warehouse import Warehouse

STATS_TABLE_PREFIX = "stats_all"
STATS_TABLE_SCHEMA = struct_of(
    struct_of(collector_id=BIGINT, snapshot_date=DATE, page=BIGINT), STATS_FIELDS
)


def run_stats_job(
    data_dir: str,
    lake: Lake,
    warehouse: Warehouse,
    run_dates: Iterable[dt.date] | None = None,
    rule: CrawlRule = CrawlRule(),
) -> dict[dt.date, int]:
    """Decode the landed pages for ``run_dates`` (all dates by default) and return the row count per day.

    Each non-empty crawl overwrites its collector's snapshot for that day; other snapshots are unchanged.
    Each day's app lists and dated warehouse table are then rebuilt from the history.
    """
    responses = read_table(lake.spark, data_dir, "stats_pages")
    days = distinct_days(responses) if run_dates is None else sorted(set(run_dates))
    history = lake.stats_history()
    reload_landed_crawls(responses, history, days, rule)
    write_lists(history.read_days(days), lake, days)

    def publish_snapshot(day: dt.date) -> int:
        snapshot_df = history.read_days([day]).select(*STATS_TABLE_SCHEMA.names)
        row_count = log_row_count(snapshot_df, f"the stats snapshot of {day}")
        warehouse.overwrite(dated_table_name(STATS_TABLE_PREFIX, day), snapshot_df)
        return row_count

    return dict(zip(days, run_concurrently(lake.spark, days, publish_snapshot)))


def stats_daily_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stats job for every landed day and return the rows of the tables it loaded."""
    lake = Lake.scratch(spark)
    warehouse = lake.warehouse()
    row_counts_by_day = run_stats_job(data_dir, lake, warehouse)
    daily_dfs = [
        warehouse.read(dated_table_name(STATS_TABLE_PREFIX, day), STATS_TABLE_SCHEMA)
        for day in row_counts_by_day
    ]
    table_name = dated_table_name_column(STATS_TABLE_PREFIX, "snapshot_date")
    return union_by_name([empty_frame(spark, STATS_TABLE_SCHEMA), *daily_dfs]).select(
        table_name.alias("table_name"), "*"
    )


def stats_snapshot_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the stats history, ingest the landed crawls twice, and return a summary of each snapshot."""
    stats, responses = read_tables(spark, data_dir, "app_stats", "stats_pages")
    history = Lake.scratch(spark).stats_history()
    import_stats(stats, history)
    for _ in range(2):
        ingest_new_crawls(responses, history)

    summary_df = (
        history.read()
        .groupBy(*CRAWL_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("appid").alias("app_count"),
            F.sum("ccu").alias("ccu_sum"),
            F.bool_or(is_decoded()).alias("was_crawled"),
        )
    )
    stored_keys_df = stats.select(
        *CRAWL_KEY, F.lit(True).alias("was_stored")
    ).distinct()
    origin = (
        F.when(~F.col("was_crawled"), "stored")
        .when(F.col("was_stored"), "replaced")
        .otherwise("added")
    )
    joined_df = summary_df.join(stored_keys_df, CRAWL_KEY, "left")
    return joined_df.select(
        *CRAWL_KEY, origin.alias("origin"), "row_count", "app_count", "ccu_sum"
    )
