"""Tests for the physical plan properties that jobs need to scale to large, skewed tables."""

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from shelfline.analytics import market, trends
from shelfline.feeds import catalog, children
from shelfline.feeds.detail_responses import get_latest_answers
from shelfline.feeds.stats_pages import decode_crawls
from shelfline.operators.concurrency import run_concurrently
from shelfline.operators.joins import lookup_join
from shelfline.operators.layout import DailyLayout
from shelfline.operators.ordering import with_row_number
from shelfline.reports import REPORTS
from shelfline.sources.tables import read_table
from tests.landed import MONDAY


def plan_of(frame: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        frame.explain(mode)
    return output.getvalue()


@pytest.fixture
def table(spark, samples):
    return lambda name: read_table(spark, str(samples / "sf0.001"), name)


def test_report_stages_have_no_python_udfs_or_non_equi_joins(
    spark, samples, monkeypatch
):
    stages = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, path: str) -> None:
        stages.append(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    results = run_concurrently(
        spark, REPORTS.values(), lambda report: report(spark, str(samples / "sf0.001"))
    )
    slow_operator_pattern = re.compile(
        "EvalPython|InPandas|CartesianProduct|NestedLoopJoin"
    )
    assert (
        stages
        and [
            plan
            for plan in map(plan_of, stages + results)
            if slow_operator_pattern.search(plan)
        ]
        == []
    )


@pytest.mark.parametrize(
    "child", children.DETAILS_TABLES[1:], ids=lambda child: child.name
)
def test_child_table_avoids_shuffle_and_prunes_description_column(child, table):
    plan = plan_of(child.derive(table("app_details")), "formatted")
    assert "Exchange" not in plan and "detailed_description" not in plan


def test_date_filter_is_pushed_down_to_every_page_scan(table):
    plan = plan_of(
        decode_crawls(table("stats_pages").where(F.col("snapshot_date") == MONDAY)),
        "formatted",
    )
    pushed_filters = re.findall("PushedFilters: .*", plan)
    assert pushed_filters and all(
        "EqualTo(snapshot_date,2025-01-13)" in filters for filters in pushed_filters
    )


def test_latest_and_top_n_queries_apply_window_group_limit_before_shuffle(table):
    queries = [
        catalog.get_latest_details(table("app_details"), "genres"),
        get_latest_answers(table("detail_payloads")),
        market.build_top_charts(table("app_stats")),
    ]
    for plan in map(plan_of, queries):
        assert (
            plan.count("Exchange")
            == len(re.findall(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan))
            > 0
        )


@pytest.mark.parametrize(
    "report", [trends.unbroken_series, trends.weekly_review_gains, trends.player_spikes]
)
def test_time_series_shuffles_once_by_app_and_day_and_once_by_app(report, table):
    assert plan_of(report(table("app_stats"))).count("Exchange") == 2


def test_layout_deduplicates_in_one_shuffle_without_buffering_entire_file(table):
    stats_df = table("app_stats")
    plan = plan_of(DailyLayout(stats_df).arrange(stats_df))
    assert re.search(
        r"Window .*\], \[snapshot_date#\d+, _file#\d+, record_id#\d+L\], \[", plan
    )
    assert len(re.findall(r"\bExchange", plan)) == 1


def test_row_numbering_spreads_duplicate_rows_across_tasks(spark, as_if_large):
    duplicates_df = spark.range(0, 9000, 1, 9).select(
        F.lit(1).alias("team"), (F.col("id") * 0).alias("item")
    )
    files = with_row_number(duplicates_df, ["team"], ["item"], "pos").inputFiles()
    assert max(spark.read.parquet(file).count() for file in files) <= 4000


def test_lookup_join_supports_aqe_skew_handling(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    events_df = session.range(0, 50_000, 1, 8).withColumn(
        "key", F.least("id", F.lit(100))
    )
    joined_df = lookup_join(events_df, events_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in plan_of(joined_df)
