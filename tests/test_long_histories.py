"""Tests that imports and dashboard tables shuffle only a small part of a long history without changing results."""

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.analytics.market import summarize_apps, build_top_charts
from shelfline.feeds import catalog
from shelfline.operators.frames import prepare_daily_write, union_by_name
from shelfline.plans.dashboard import refresh_dashboard
from shelfline.plans.histories import import_stats
from shelfline.plans.marts import app_overview
from shelfline.schemas import APP_STATS_SCHEMA, LANDED_TABLE_SCHEMAS
from tests.compare import assert_same_rows, rows, values
from tests.costs import measuring
from tests.landed import MONDAY, day, create_df, stats_row


def history(spark: SparkSession, apps: int, days: int, tasks: int) -> DataFrame:
    """Generate one synthetic stats row per app and day, ordered by day. Playtime increases with appid."""
    appid = F.col("id") % apps
    synthetic_df = spark.range(0, apps * days, 1, tasks).select(
        F.col("id").alias("record_id"),
        F.date_add(F.lit(MONDAY), (F.col("id") / apps).cast("int")).alias(
            "snapshot_date"
        ),
        appid.alias("appid"),
        appid.alias("average_2weeks"),
        F.col("id").alias("ccu"),
        F.lit("1,000 .. 2,000").alias("owners"),
    )
    return union_by_name([create_df("app_stats", []), synthetic_df])


def test_import_does_not_shuffle_data_rows(spark, lake):
    stats_df = history(spark, apps=500, days=6, tasks=2)
    with measuring(spark) as metrics:
        import_stats(stats_df, lake.stats_history())
    assert rows(lake.stats_history().read(), *APP_STATS_SCHEMA.names) == rows(stats_df)
    assert metrics.shuffled_rows < 50 and metrics.write_memory == 0


@pytest.mark.parametrize("days", [8, 70])
def test_import_repartitions_to_avoid_small_files(spark, lake, days):
    import_stats(
        history(spark, apps=30, days=days, tasks=1).repartition(4, "appid"),
        lake.stats_history(),
    )
    stored_df = lake.stats_history().read()
    assert (stored_df.count(), len(stored_df.inputFiles())) == (30 * days, days)


def test_initial_import_discovers_loads_and_plans_files_in_one_scan(spark, lake):
    with measuring(spark) as metrics:
        import_stats(history(spark, apps=500, days=6, tasks=4), lake.stats_history())
    assert metrics.read_rows == 2 * 500 * 6


def test_incremental_import_handles_duplicates_and_null_ids(lake):
    records = [
        stats_row(1),
        stats_row(None),
        stats_row(2, record_id=None),
        stats_row(3, on=1),
    ] * 2
    versions = []
    for source_rows in ([], records, records, [*records, stats_row(4, on=1)]):
        import_stats(
            create_df("app_stats", source_rows).repartition(3), lake.stats_history()
        )
        versions.append(lake.stats_history().version)
    assert versions == [0, 1, 1, 2]
    assert values(lake.stats_history().read(), "appid") == [
        1,
        1,
        2,
        2,
        3,
        3,
        4,
        None,
        None,
    ]


@pytest.mark.parametrize("days, files_a_day", [(4, 4), (5, 1)])
def test_incremental_import_uses_same_file_layout_as_initial_import(
    spark, lake, days, files_a_day
):
    for total_days in (days, 2 * days):
        import_stats(
            history(spark, apps=30, days=total_days, tasks=1).repartition(4, "appid"),
            lake.stats_history(),
        )
        assert len(lake.stats_history().read().inputFiles()) == total_days * files_a_day


def test_daily_write_inherits_session_config_without_mutating_it(spark, as_if_large):
    original_conf = spark.conf.getAll
    prepared_df = prepare_daily_write(history(spark, apps=5, days=2, tasks=1))
    assert original_conf.items() < prepared_df.sparkSession.conf.getAll.items()
    assert spark.conf.getAll == original_conf


def test_overview_shuffles_full_rows_only_for_latest_day_per_app(spark):
    overview_df = app_overview(
        history(spark, apps=200, days=10, tasks=10), create_df("app_details", [])
    )
    with measuring(spark) as metrics:
        assert_same_rows(
            overview_df.select("appid", "stats_date", "ccu"),
            [(n, day(9), 1800 + n) for n in range(200)],
        )
    assert metrics.shuffled_rows == 200


@pytest.mark.parametrize("broadcast_app_days", [0, 1, 100])
def test_prefilter_keeps_latest_rows_regardless_of_broadcast_limit(
    monkeypatch, broadcast_app_days
):
    monkeypatch.setattr(catalog, "_BROADCAST_APP_DAYS", broadcast_app_days)
    app_days = [(1, 2), (1, 2), (1, 0), (2, 1), (2, 2), (3, 0), (3, 0), (None, 3)]
    records = [
        stats_row(appid, offset, ccu=index)
        for index, (appid, offset) in enumerate(app_days)
    ]
    stats_df = create_df(
        "app_stats", [*records, *records, stats_row(4, snapshot_date=None, ccu=9)]
    )
    latest_df = catalog.get_latest_stats(
        catalog.prefilter_to_latest_days(stats_df), "ccu"
    )
    assert_same_rows(
        latest_df, [(1, day(2), 1), (2, day(2), 4), (3, day(0), 6), (4, None, 9)]
    )


def test_top_charts_shuffle_only_candidate_rows(spark):
    with measuring(spark) as metrics:
        charts_df = build_top_charts(
            history(spark, apps=10_000, days=2, tasks=2), size=5
        )
        assert_same_rows(
            charts_df.select("snapshot_date", "chart", "chart_pos", "appid"),
            [
                (day(offset), chart, n, 10_000 - n)
                for offset in (0, 1)
                for chart in ("owned", "two_weeks")
                for n in range(1, 6)
            ],
        )
    assert metrics.shuffled_rows < 1000


@pytest.mark.parametrize("broadcast_app_days", [30, 1000])
def test_top_charts_are_exact_with_corrections_ties_and_sparse_days(
    monkeypatch, broadcast_app_days
):
    monkeypatch.setattr(catalog, "_BROADCAST_APP_DAYS", broadcast_app_days)
    apps = range(1, 101)
    records = [
        *(
            stats_row(appid, offset, average_2weeks=appid)
            for appid in apps
            for offset in (0, 1)
        ),
        *(stats_row(appid, average_2weeks=appid % 2) for appid in apps[10:]),
        stats_row(100, on=1, average_2weeks=None),
        *(
            stats_row(appid, on=2, average_2weeks=7, ccu={1: None, 2: -1}.get(appid, 0))
            for appid in apps
        ),
        stats_row(5, on=3, average_2weeks=1),
        *(
            stats_row(
                appid, snapshot_date=None, average_2weeks=2**62 + appid, ccu=101 - appid
            )
            for appid in apps
        ),
    ]
    top_apps = {
        day(0): [10, 9],
        day(1): [99, 98],
        day(2): [3, 4],
        day(3): [5],
        None: [100, 99],
    }
    assert_same_rows(
        build_top_charts(create_df("app_stats", records * 2), size=2).select(
            "snapshot_date", "chart_pos", "appid"
        ),
        [
            (date, *entry)
            for date, appids in top_apps.items()
            for entry in enumerate(appids, 1)
        ],
    )


def test_refresh_builds_overview_charts_and_row_counts_in_four_scans(spark, lake):
    apps, days = 10_000, 20
    # One app leaves the catalog each day, so the overview cannot prune any days.
    stats_df = history(spark, apps, days, tasks=2).filter(
        F.datediff("snapshot_date", F.lit(MONDAY)) <= F.col("appid")
    )
    import_stats(stats_df, lake.stats_history())
    with measuring(spark) as metrics:
        refreshed = refresh_dashboard(
            {name: create_df(name, []) for name in LANDED_TABLE_SCHEMAS}, lake
        )
    assert metrics.read_rows < 5 * apps * days
    overview_df, charts_df, counts_df = refreshed
    assert_same_rows(
        overview_df.select("appid", "stats_date"),
        [(n, day(min(n, days - 1))) for n in range(apps)],
    )
    assert_same_rows(
        counts_df.groupBy("appid").sum("rows"),
        [(n, min(n + 1, days)) for n in range(apps)],
    )
    assert charts_df.count() == 2 * 100 * days


@pytest.mark.parametrize("size", [2, 500], ids=["with bars", "without bars"])
def test_precomputed_summary_preserves_results_with_duplicates_corrections_and_null_keys(
    size,
):
    apps = range(1, 61)
    records = [
        *(
            stats_row(appid, offset, average_2weeks=appid)
            for appid in apps
            for offset in (0, 1)
        ),
        *(stats_row(appid, average_2weeks=0) for appid in apps[10:]),
        stats_row(60, on=1, average_2weeks=None),
        stats_row(5, on=2, average_2weeks=1),
        *(
            stats_row(appid, snapshot_date=None, average_2weeks=appid)
            for appid in (1, 99)
        ),
        stats_row(None, on=3, average_2weeks=1000),
    ]
    stats_df = create_df("app_stats", records * 2)
    details_df = create_df("app_details", [])
    summary = summarize_apps(stats_df, size)
    assert rows(build_top_charts(stats_df, size, summary)) == rows(
        build_top_charts(stats_df, size)
    )
    assert rows(app_overview(stats_df, details_df, summary.app_days)) == rows(
        app_overview(stats_df, details_df)
    )
    counts_df = stats_df.filter("appid is not null").groupBy("appid").count()
    assert rows(summary.app_days.groupBy("appid").sum("rows")) == rows(counts_df)


def test_refresh_returns_empty_tables_for_empty_input(lake):
    refreshed = refresh_dashboard(
        {name: create_df(name, []) for name in LANDED_TABLE_SCHEMAS}, lake
    )
    assert [table.count() for table in refreshed] == [0, 0, 0]
