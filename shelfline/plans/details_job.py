"""The weekly details job and the backfill of past weeks' tables."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.feeds.children import DETAILS_TABLES, DetailsTable
from shelfline.functions.dates import dated_table_name, day_of, monday_of
from shelfline.operators.concurrency import run_concurrently
from shelfline.operators.frames import (
    distinct_days,
    empty_frame,
    small_frame,
    union_by_name,
)
from shelfline.plans.histories import import_details, ingest_detail_responses
from shelfline.schemas import BIGINT, DATE, INT, TEXT, struct_of
from shelfline.sources.lake import Lake
from shelfline.sources.scratch import materialize, release
from shelfline.sources.snapshots import log_row_count
from shelfline.sources.tables import read_table, read_tables
from shelfline.sources.versioned import DatedTable
from shelfline.sources.warehouse import Warehouse

WEEK = dt.timedelta(days=7)
# Lineage columns that identify the source batch of each row in the five tables.
BATCH_SCHEMA = struct_of(collector_id=BIGINT, snapshot_date=DATE, batch_num=INT)
_MAX_CONCURRENT_WEEKS = 3


def details_table_name(table: DetailsTable, week: dt.date) -> str:
    """The warehouse name of one of a week's five tables, such as ``details_raw_2025_01_13``."""
    return dated_table_name(f"details_{table.name}", week)


def _overwrite_weekly_tables(
    spark: SparkSession,
    warehouse: Warehouse,
    dfs: Mapping[DetailsTable, DataFrame],
    week: dt.date,
) -> None:
    run_concurrently(
        spark,
        dfs,
        lambda table: warehouse.overwrite(details_table_name(table, week), dfs[table]),
    )


def load_details_tables(
    history: DatedTable,
    warehouse: Warehouse,
    week: dt.date,
    until: dt.date | None = None,
) -> int:
    """Overwrite a week's raw table and four child tables from the history up to ``until``; return the row count.

    All five are always written, so rerunning after a partial load completes the set. Nothing is cached
    because each child table reads only the few Parquet columns it needs.
    """
    records = history.read_days(
        day for day in history.days() if day <= (until or dt.date.max)
    )
    row_count = log_row_count(records, "the details history")
    _overwrite_weekly_tables(
        history.spark,
        warehouse,
        {table: table.derive(records, BATCH_SCHEMA.names) for table in DETAILS_TABLES},
        week,
    )
    return row_count


def run_details_job(
    data_dir: str, lake: Lake, warehouse: Warehouse, run_date: dt.date | None = None
) -> dt.date | None:
    """Ingest landed snapshots and responses, then load the five tables from the full details history.

    If ``run_date`` is given, data after its week is excluded. Otherwise the job runs for the week of the
    latest response, falling back to the latest stored snapshot. Returns that week's Monday, or None if
    there is nothing to load.
    """
    responses, snapshots = read_tables(
        lake.spark, data_dir, "detail_payloads", "app_details"
    )
    week = run_date and monday_of(run_date)
    if week:
        responses = responses.filter(day_of("fetched_at") < week + WEEK)
        snapshots = snapshots.filter(F.col("snapshot_date") <= week)
    history = lake.details_history()
    import_details(snapshots, history)
    weeks = ingest_detail_responses(responses, history) or map(
        monday_of, history.days()
    )
    target_week = week or max(weeks, default=None)
    if target_week:
        load_details_tables(history, warehouse, target_week, until=week)
    return target_week


def backfill_details(
    details: DataFrame,
    lake: Lake,
    warehouse: Warehouse,
    first: dt.date = dt.date.min,
    last: dt.date = dt.date.max,
) -> list[dt.date]:
    """Backfill the five tables for each stored week from ``first`` to ``last``, using the data as of that week.

    Weeks completed by an earlier call are skipped. Returns all weeks in the range.
    """
    weeks = [week for week in distinct_days(details) if first <= week <= last]
    pending_weeks = [
        week for week in weeks if not lake.is_done(dated_table_name("backfill", week))
    ]
    if not pending_weeks:
        return weeks

    def derive_table(table: DetailsTable) -> DataFrame:
        # Weekly tables are cumulative, so parse the nested columns once and reuse the result for every week.
        df = table.derive(
            details.filter(F.col("snapshot_date") <= pending_weeks[-1]),
            BATCH_SCHEMA.names,
        )
        return materialize(df) if table.value_column and len(pending_weeks) > 1 else df

    dfs = dict(
        zip(DETAILS_TABLES, run_concurrently(lake.spark, DETAILS_TABLES, derive_table))
    )

    def load_week(week: dt.date) -> None:
        as_of_dfs = {
            table: df.filter(F.col("snapshot_date") <= week)
            for table, df in dfs.items()
        }
        _overwrite_weekly_tables(lake.spark, warehouse, as_of_dfs, week)
        lake.mark_done(dated_table_name("backfill", week))

    run_concurrently(
        lake.spark, pending_weeks, load_week, at_once=_MAX_CONCURRENT_WEEKS
    )
    release(*dfs.values())
    return weeks


def _read_loaded_values(
    spark: SparkSession, warehouse: Warehouse, weeks: list[dt.date]
) -> DataFrame:
    """Union the tables for ``weeks``, projected to the table name, app ID and, for child tables, the value column."""
    schema = struct_of(table_name=TEXT, store_appid=TEXT, value=BIGINT)
    dfs = [empty_frame(spark, schema)]
    for week in weeks:
        for table in DETAILS_TABLES:
            table_name = details_table_name(table, week)
            value_field = {table.value_column: INT} if table.value_column else {}
            df = warehouse.read(
                table_name, struct_of(store_appid=TEXT, **value_field)
            ).withColumn("table_name", F.lit(table_name))
            dfs.append(df.withColumnsRenamed(dict.fromkeys(value_field, "value")))
    return union_by_name(dfs)


def details_weekly_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the details job and return the row count and value sum per loaded warehouse table and app."""
    lake = Lake.scratch(spark)
    week = run_details_job(data_dir, lake, lake.warehouse())
    return (
        _read_loaded_values(spark, lake.warehouse(), [week] if week else [])
        .groupBy("table_name", "store_appid")
        .agg(F.count("*").alias("row_count"), F.sum("value").alias("value_sum"))
    )


def details_weekly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every stored week and return the row count and non-null value count of each table."""
    lake = Lake.scratch(spark)
    weeks = backfill_details(
        read_table(spark, data_dir, "app_details"), lake, lake.warehouse()
    )
    is_raw = F.col("table_name").startswith("details_raw_")
    has_value = F.when(is_raw, F.isnotnull("store_appid")).otherwise(
        F.isnotnull("value")
    )
    counts = (
        _read_loaded_values(spark, lake.warehouse(), weeks)
        .groupBy("table_name")
        .agg(
            F.count("*").alias("row_count"), F.count_if(has_value).alias("value_count")
        )
    )
    table_weeks = [
        (details_table_name(table, week), week)
        for week in weeks
        for table in DETAILS_TABLES
    ]
    expected_tables = small_frame(
        spark, table_weeks, struct_of(table_name=TEXT, run_date=DATE)
    )
    return expected_tables.join(counts, "table_name", "left").fillna(0)
