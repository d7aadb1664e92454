"""Ingest landed pages and responses into the stats and details histories, then build the dashboard tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.analytics.market import CHARTS, summarize_apps, build_top_charts
from shelfline.feeds.catalog import is_stub, with_appid
from shelfline.operators.concurrency import run_concurrently
from shelfline.operators.frames import union_by_name
from shelfline.plans import histories
from shelfline.plans.marts import write_app_overview
from shelfline.sources.lake import Lake
from shelfline.sources.tables import Tables, read_table, read_tables

_INPUT_TABLES = ("app_stats", "stats_pages", "app_details", "detail_payloads")


def refresh_dashboard(source: Tables, lake: Lake) -> list[DataFrame]:
    """Update both histories, then overwrite and return the ``app_overview`` and ``daily_top_charts`` tables.

    The third DataFrame returned is the summary used to select the rows of both tables. Summing its ``rows``
    column per app gives that app's row count in the stats history.
    """
    snapshots, pages, records, responses = read_tables(
        lake.spark, source, *_INPUT_TABLES
    )
    stats_history = lake.stats_history()
    details_history = lake.details_history()

    def update_stats() -> None:
        histories.import_stats(snapshots, stats_history)
        histories.ingest_new_crawls(pages, stats_history)

    def update_details() -> None:
        histories.import_details(records, details_history)
        histories.ingest_detail_responses(responses, details_history)

    run_concurrently(
        lake.spark, [update_stats, update_details], lambda update: update()
    )
    stats = stats_history.read()
    summary = summarize_apps(stats)
    write_tasks = [
        lambda: write_app_overview(
            stats, details_history.read(), lake, summary.app_days
        ),
        lambda: lake.overwrite(
            "daily_top_charts", build_top_charts(stats, tally=summary)
        ),
    ]
    return [
        *run_concurrently(lake.spark, write_tasks, lambda write: write()),
        summary.app_days,
    ]


def feeds_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard before and after the responses land.

    Returns each app's overview, history row counts and chart positions.
    """
    tables = {name: read_table(spark, data_dir, name) for name in _INPUT_TABLES}
    lake = Lake.scratch(spark)
    refresh_dashboard(
        tables
        | {
            name: tables[name].filter("false")
            for name in ("stats_pages", "detail_payloads")
        },
        lake,
    )
    overview, charts, stats_counts = refresh_dashboard(tables, lake)

    details_rows = with_appid(lake.details_history().read()).select(
        "appid",
        F.when(~is_stub(), F.col("snapshot_date")).alias("details_date"),
        F.lit(True).alias("is_details"),
    )
    latest_charts = charts.filter(
        F.col("snapshot_date") == max(lake.stats_history().days(), default=None)
    )
    app_metrics = (
        union_by_name([stats_counts, details_rows, latest_charts])
        .groupBy("appid")
        .agg(
            F.max("details_date").alias("details_date"),
            F.sum("rows").alias("stats_rows"),
            F.count("is_details").alias("details_rows"),
            *[
                F.max(F.when(F.col("chart") == chart, F.col("chart_pos"))).alias(
                    f"{chart}_pos"
                )
                for chart in CHARTS
            ],
        )
    )
    return overview.join(app_metrics, "appid")
