"""Test that jobs sharing a lake write to the same two history tables without data loss and feed the reports."""

import json

import pytest

from shelfline.cli import main
from shelfline.plans.dashboard import refresh_dashboard
from shelfline.plans.histories import import_stats
from shelfline.plans.retention import monthly_figures, archive_old_days
from shelfline.plans.run_completion import RunCompletion
from shelfline.plans.star_schema import (
    DAILY_FACT_SCHEMA,
    ReferentialIntegrityError,
    StarSchema,
)
from shelfline.sources.lake import Lake
from shelfline.sources.versioned import DatedTable
from tests.compare import get_parquet_mtimes, rows, values
from tests.landed import (
    MONDAY,
    day,
    detail_body,
    detail_response,
    details_row,
    create_df,
    write_landing_tables,
    list_entry,
    log_row,
    make_timestamp,
    page_body,
    page_response,
    stats_row,
    failed_details_row,
)
from tests.stops import stopping_at


@pytest.fixture
def run(tmp_path, lake):
    def run_commands(*commands: str) -> None:
        for command in commands:
            main([*command.split(), "--data", str(tmp_path), "--lake", lake.root])

    return run_commands


def table(lake: Lake, path: str):
    return lake.spark.read.parquet(f"{lake.root}/{path}")


def test_both_feeds_preserves_weeks_and_records_loaded_by_details_job(
    run, lake, tmp_path
):
    responses = [detail_response(1), detail_response(2)]
    write_landing_tables(
        tmp_path,
        app_details=[details_row(9, -1)],
        detail_payloads=responses,
        stats_pages=[page_response(0, page_body(1))],
    )
    run("details", "both-feeds --day 2025-01-13")
    raw_df = table(lake, "warehouse/details_raw_2025_01_13")
    assert rows(raw_df, "store_appid", "snapshot_date", "batch_num") == [
        ("1", MONDAY, 1),
        ("2", MONDAY, None),
        ("9", day(-7), 1),
    ]


@pytest.mark.parametrize("order", [1, -1], ids=["import first", "import last"])
def test_stats_job_replaces_only_crawled_snapshots(run, lake, tmp_path, order):
    stored_stats = [stats_row(1), stats_row(2, collector_id=2), stats_row(3, on=-3)]
    write_landing_tables(
        tmp_path, app_stats=stored_stats, stats_pages=[page_response(0, page_body(7))]
    )
    run(*["import-stats", "stats --days 2025-01-10 2025-01-13"][::order])
    assert values(lake.stats_history().read(), "appid") == [2, 3, 7]


def test_resumed_ingest_populates_details_tables_and_reports(run, lake, tmp_path):
    page_json = json.dumps({101: {"appid": 101, "name": "New", "average_2weeks": 60}})
    responses = [
        detail_response(appid, body=detail_body(appid, genres=[{"id": "4"}]))
        for appid in range(1, 102)
    ]
    write_landing_tables(
        tmp_path,
        app_stats=[stats_row(101, on=-1)],
        stats_pages=[page_response(0, page_json)],
        detail_payloads=responses,
    )
    run("stats", "ingest --max-batches 1")
    assert lake.details_history().read().count() == 100

    run("ingest", "details", "marts", "report daily_top_charts")
    assert rows(
        table(lake, "warehouse/details_genres_2025_01_13").groupBy("batch_num").count()
    ) == [(1, 100), (2, 1)]
    overview_df = table(lake, "app_overview")
    assert rows(overview_df, "name", "stats_date", "type", "genre_ids") == [
        ("New", MONDAY, "game", "4")
    ]
    assert rows(table(lake, "daily_top_charts"), "snapshot_date", "chart") == [
        (MONDAY, "two_weeks")
    ]


def test_decoded_record_ids_are_unique_ordered_by_response_and_stable_across_reruns(
    lake, spark, tmp_path
):
    pages = [
        page_response(page, page_body(1, 2), fetch_id=fetch_id)
        for page, fetch_id in enumerate([-5, 8, 2**63 - 1])
    ]
    data_dir = write_landing_tables(
        tmp_path, app_stats=[stats_row(1, on=-1)], stats_pages=pages
    )
    for target_lake in (lake, Lake(spark, f"{tmp_path}/other")):
        refresh_dashboard(data_dir, target_lake)
        history_df = target_lake.stats_history().read()
        assert rows(history_df) == rows(lake.stats_history().read())
    assert len(set(values(history_df, "record_id"))) == 7
    assert set(values(history_df, "written_at")) == {
        make_timestamp(on=-1),
        make_timestamp(),
    }
    assert [row.page for row in history_df.orderBy("record_id").collect()] == [
        0,
        0,
        0,
        1,
        1,
        2,
        2,
    ]

    mtimes_before = get_parquet_mtimes(lake.path("stats"))
    refresh_dashboard(data_dir, lake)
    assert get_parquet_mtimes(lake.path("stats")) == mtimes_before


def test_run_resumes_until_no_entries_are_pending(lake, tmp_path):
    def run_job(*responses: dict) -> list[tuple]:
        job = RunCompletion(lake, batch_size=2)
        job.run(
            write_landing_tables(tmp_path, detail_payloads=responses), lake.warehouse()
        )
        return rows(job.checkpoints(), "collector_id", "remaining", "next_batch")

    list_entries = [
        *map(list_entry, (1, 2, 3, 3, 3, 4, None)),
        list_entry(1, collector_id=2),
    ]
    finished_log_row = log_row(
        "25-01-13-01:00:00,remaining_apps(0).parquet,1", collector_id=2
    )
    write_landing_tables(
        tmp_path,
        app_lists=list_entries,
        app_details=[details_row(1)],
        resume_log=[finished_log_row],
    )
    assert run_job(
        detail_response(2), detail_response(4), detail_response(3, body="null")
    ) == [(1, 3, 2)]
    mtimes_before = get_parquet_mtimes(lake.path("details"))

    assert run_job(detail_response(3, body=""), detail_response(1, collector_id=2)) == [
        (1, 0, 4)
    ]
    assert (
        mtimes_before.items() <= get_parquet_mtimes(lake.path("details")).items()
        and not lake.details_history().unused_folders()
    )
    raw_rows = rows(
        table(lake, "warehouse/details_raw_2025_01_13"),
        "batch_num",
        "store_appid",
        "type",
    )
    assert raw_rows == [
        (1, "1", "game"),
        (2, "3", "nan"),
        (2, "3", "nan"),
        (3, "3", "nan"),
        (3, "4", "game"),
    ]
    assert len(set(values(lake.details_history().read(), "record_id"))) == 5


def test_failure_between_archive_and_drop_does_not_lose_or_double_count_days(lake):
    daily_metrics = [
        (0, 10, "7"),
        (0, 20, "9.0"),
        (1, -1, "free"),
        (2, 40, "8"),
        (3, 1, "1"),
    ]
    stats = [
        stats_row(
            1,
            day_offset,
            ccu=ccu,
            price=price,
            positive=None if day_offset == 2 else day_offset,
        )
        for day_offset, ccu, price in daily_metrics
    ]
    import_stats(
        create_df("app_stats", [*stats, stats[1], stats_row(None)]),
        lake.stats_history(),
    )
    with stopping_at(DatedTable, "drop_days"):
        archive_old_days(lake, keep_days=3)
    assert (
        len(lake.stats_history().days())
        == 4
        == sum(values(monthly_figures(lake), "observed_days"))
    )

    assert [archive_old_days(lake, keep_days=1) for _ in range(2)] == [
        [day(0), day(1), day(2)],
        [],
    ]
    assert rows(
        monthly_figures(lake).drop("appid", "month_start", "negative", "owners")
    ) == [
        ("archive", 3, day(2), 30.0, 40, 8, None),
        ("daily", 1, day(3), 1.0, 1, 1, 3),
    ]
    assert len(lake.stats_history().unused_folders()) == 3


def test_star_schema_load_preserves_keys_and_facts_across_failures_and_reruns(lake):
    names_by_day = {0: "A", 1: "A", 2: None, 7: "A", 8: "A"}
    stats_df = create_df(
        "app_stats",
        [
            stats_row(1, day_offset, name=name)
            for day_offset, name in names_by_day.items()
        ],
    )
    details_df = create_df(
        "app_details",
        [
            details_row(1, 1, genres="[{'id': '10'}, {'id': '2'}]"),
            failed_details_row(1, 1),
        ],
    )
    StarSchema(lake).load(stats_df, details_df, until=day(2))
    initial_fact_mtimes = get_parquet_mtimes(lake.path("fact_app_day"))
    with stopping_at(DatedTable, "append"):
        StarSchema(lake).load(stats_df, details_df, until=day(7))

    star_schema = StarSchema(lake)
    star_schema.load(stats_df, details_df)
    assert rows(
        star_schema.described_facts(),
        "snapshot_date",
        "app_key",
        "valid_to",
        "name",
        "genre_ids",
    ) == [
        (day(0), 1, day(2), "A", None),
        (day(1), 1, day(2), "A", None),
        (day(2), 2, day(7), None, None),
        (day(7), 3, None, "A", "2,10"),
        (day(8), 3, None, "A", "2,10"),
    ]
    assert rows(star_schema.genres.read()) == [(3, 10), (3, 2)]
    mtimes_before_rerun = get_parquet_mtimes(lake.root)
    star_schema.load(stats_df, details_df)
    assert (
        initial_fact_mtimes.items()
        <= mtimes_before_rerun.items()
        == get_parquet_mtimes(lake.root).items()
    )

    star_schema.facts.append(create_df(DAILY_FACT_SCHEMA, [(99, day(9), 0, 0)]))
    with pytest.raises(ReferentialIntegrityError, match="99 has 0 rows"):
        star_schema.check()
