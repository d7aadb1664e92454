"""Tests for reruns, failures and restarts of the stats, details and combined feed jobs."""

import json
from dataclasses import dataclass, field

import pyarrow.parquet as pq
import pytest

from shelfline.functions.dates import monday_of
from shelfline.plans.app_lists import MissingAppListError, build_missing_lists
from shelfline.plans.batch_ingest import BatchIngest, details_batch_ingest
from shelfline.plans.both_feeds import (
    entry_outcomes,
    run_both_feeds,
    run_listed_details_job,
)
from shelfline.plans.details_job import BATCH_SCHEMA, backfill_details, run_details_job
from shelfline.plans.histories import import_stats, reload_landed_crawls
from shelfline.plans.resume import plan_resume, write_checkpoints
from shelfline.plans.stats_job import run_stats_job
from shelfline.schemas import DETAIL_COLUMNS
from shelfline.sources import files
from shelfline.sources.lake import Lake
from shelfline.sources.versioned import VersionedTable
from tests.compare import assert_same_rows, get_parquet_mtimes, rows, values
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
from tests.odd_tables import EdgeCaseTableGenerator
from tests.stops import InjectedFailure, stopping_at

DETAILS_KINDS = ["categories", "genres", "metacritic", "price", "raw"]


@dataclass
class SpyWarehouse:
    """Wraps the lake's warehouse to record loaded tables and optionally fail on the ``stop_at`` table."""

    lake: Lake
    stop_at: str | None = None
    loaded: list[str] = field(default_factory=list)

    def overwrite(self, name, df):
        if name == self.stop_at:
            raise InjectedFailure
        self.lake.warehouse().overwrite(name, df)
        self.loaded.append(name)


def read_warehouse_table(lake: Lake, name: str):
    return lake.spark.read.parquet(f"{lake.path('warehouse')}/{name}")


def test_stats_rerun_overwrites_only_requested_day(lake, tmp_path):
    data_dir = write_landing_tables(
        tmp_path,
        stats_pages=[
            page_response(0, page_body(3, 1)),
            page_response(0, page_body(5), on=1),
        ],
    )
    assert run_stats_job(data_dir, lake, lake.warehouse()) == {day(0): 2, day(1): 1}
    first_day_mtimes = get_parquet_mtimes(
        f"{lake.path('warehouse')}/stats_all_2025_01_13"
    )

    write_landing_tables(
        tmp_path,
        stats_pages=[
            page_response(0, page_body(8)),
            page_response(0, page_body(7, 6), on=1),
        ],
    )
    assert run_stats_job(data_dir, lake, lake.warehouse(), [day(1), day(2)]) == {
        day(1): 2,
        day(2): 0,
    }
    assert values(lake.stats_history().read(), "appid") == [1, 3, 6, 7]
    assert rows(lake.app_lists().read(), "appid", "list_pos") == [
        (1, 1),
        (3, 2),
        (6, 1),
        (7, 2),
    ]
    assert values(read_warehouse_table(lake, "stats_all_2025_01_14"), "appid") == [6, 7]
    assert (
        get_parquet_mtimes(f"{lake.path('warehouse')}/stats_all_2025_01_13")
        == first_day_mtimes
    )


def test_crawl_reload_atomically_replaces_only_matching_snapshot(lake):
    existing_rows = [
        stats_row(1),
        stats_row(2, collector_id=2),
        stats_row(3, collector_id=3),
        stats_row(4, on=-1),
    ]
    import_stats(create_df("app_stats", existing_rows), lake.stats_history())
    previous_day_files = lake.stats_history().read_days([day(-1)]).inputFiles()
    crawls = create_df(
        "stats_pages",
        [page_response(0, page_body(9)), page_response(0, "{}", collector_id=2)],
    )

    with stopping_at(files, "publish"):
        reload_landed_crawls(crawls, lake.stats_history(), [MONDAY])
    assert values(lake.stats_history().read(), "appid") == [1, 2, 3, 4]

    reload_landed_crawls(crawls, lake.stats_history(), [MONDAY])
    assert values(lake.stats_history().read(), "appid") == [2, 3, 4, 9]
    assert lake.stats_history().read_days([day(-1)]).inputFiles() == previous_day_files


def test_app_lists_are_built_once_and_sorted_by_position(lake):
    stats = [stats_row(appid) for appid in (None, 9, 2, 2, 5)] + [
        stats_row(1, collector_id=2)
    ]
    existing_lists = create_df("app_lists", [list_entry(7, collector_id=2)])
    build_missing_lists(create_df("app_stats", stats), existing_lists, lake)
    initial_mtimes = get_parquet_mtimes(lake.path("app_lists"))

    build_missing_lists(
        create_df("app_stats", [*stats, stats_row(3), stats_row(4, on=1)]),
        existing_lists,
        lake,
    )
    assert rows(lake.app_lists().read(), "appid", "list_pos") == [
        (2, 1),
        (2, 2),
        (4, 1),
        (5, 3),
        (9, 4),
        (None, 5),
    ]
    assert initial_mtimes.items() <= get_parquet_mtimes(lake.path("app_lists")).items()
    for path in initial_mtimes:
        positions = pq.ParquetFile(path).read()["list_pos"].to_pylist()
        assert positions == sorted(positions)


def test_details_job_restart_loads_all_tables_after_partial_failure(lake, tmp_path):
    body = detail_body(
        2, price_overview={"final": 5, "final_formatted": "5\xa0"}, genres=[{"id": "3"}]
    )
    data_dir = write_landing_tables(
        tmp_path,
        app_details=[details_row(1, -1)],
        detail_payloads=[detail_response(2, body=body)],
    )
    with pytest.raises(InjectedFailure):
        run_details_job(
            data_dir, lake, SpyWarehouse(lake, stop_at="details_price_2025_01_13")
        )
    snapshot_mtimes = get_parquet_mtimes(lake.path("details"))

    warehouse = SpyWarehouse(lake)
    assert run_details_job(data_dir, lake, warehouse) == MONDAY
    assert sorted(warehouse.loaded) == [
        f"details_{kind}_2025_01_13" for kind in DETAILS_KINDS
    ]
    assert rows(
        read_warehouse_table(lake, "details_price_2025_01_13"), "store_appid", "final"
    ) == [("1", None), ("2", 5)]
    assert read_warehouse_table(lake, "details_raw_2025_01_13").columns == [
        *BATCH_SCHEMA.names,
        *DETAIL_COLUMNS,
    ]
    assert get_parquet_mtimes(lake.path("details")) == snapshot_mtimes


def test_details_job_includes_late_responses_and_excludes_later_weeks(lake, tmp_path):
    data_dir = write_landing_tables(
        tmp_path, app_details=[details_row(1, 1)], detail_payloads=[detail_response(2)]
    )
    run_details_job(data_dir, lake, lake.warehouse(), day(3))
    write_landing_tables(
        tmp_path, detail_payloads=[detail_response(3, on=6), detail_response(4, on=7)]
    )
    run_details_job(data_dir, lake, lake.warehouse(), day(3))
    assert values(
        read_warehouse_table(lake, "details_raw_2025_01_13"), "store_appid"
    ) == ["2", "3"]


def test_backfill_restart_loads_only_incomplete_weeks_in_range(lake):
    details = create_df("app_details", [details_row(1, week) for week in (-2, -1, 0)])
    with pytest.raises(InjectedFailure):
        backfill_details(
            details,
            lake,
            SpyWarehouse(lake, stop_at="details_genres_2025_01_06"),
            first=day(-7),
        )
    warehouse = SpyWarehouse(lake)
    assert backfill_details(details, lake, warehouse, first=day(-7)) == [
        day(-7),
        day(0),
    ]
    assert sorted(warehouse.loaded) == [
        f"details_{kind}_2025_01_06" for kind in DETAILS_KINDS
    ]
    assert values(
        read_warehouse_table(lake, "details_raw_2025_01_06"), "snapshot_date"
    ) == [day(-14), day(-7)]


def test_both_feeds_filters_details_by_app_list_and_skips_completed_steps(
    lake, tmp_path
):
    stats_dir = write_landing_tables(
        tmp_path / "stats",
        stats_pages=[page_response(0, page_body(*range(101, 0, -1)))],
    )
    responses = [
        detail_response(1),
        detail_response(101, on=6, body="", name="asked"),
        detail_response(500),
    ]
    ignored_responses = [
        detail_response(2, body="null"),
        detail_response(2, on=7),
        detail_response(2, collector_id=2),
    ]
    details_dir = write_landing_tables(
        tmp_path / "details", detail_payloads=responses + ignored_responses
    )
    with pytest.raises(InjectedFailure):
        run_both_feeds(
            stats_dir,
            details_dir,
            lake,
            SpyWarehouse(lake, "details_raw_2025_01_13"),
            MONDAY,
        )

    warehouse = SpyWarehouse(lake)
    for _ in range(2):
        run_both_feeds(stats_dir, details_dir, lake, warehouse, MONDAY)
    assert sorted(warehouse.loaded) == [
        f"details_{kind}_2025_01_13" for kind in DETAILS_KINDS
    ]
    assert values(
        read_warehouse_table(lake, "details_raw_2025_01_13"), "store_appid"
    ) == ["1", "101"]
    assert rows(
        entry_outcomes(lake.app_lists().read(), lake).filter("appid in (1, 2, 101)")
    ) == [
        (1, 1, 1, "App 1", "detail", 1, "Store 1"),
        (1, 1, 2, "App 2", "unanswered", None, None),
        (1, 2, 101, "App 101", "stub", 101, "App 101"),
    ]

    write_landing_tables(
        tmp_path / "details", detail_payloads=[detail_response(3, on=2)]
    )
    run_both_feeds(stats_dir, details_dir, lake, warehouse, MONDAY)
    assert values(
        read_warehouse_table(lake, "details_raw_2025_01_13"), "store_appid"
    ) == ["1", "101", "3"]


def test_details_job_raises_when_app_list_is_missing(lake, tmp_path):
    with pytest.raises(MissingAppListError, match="2025-01-13"):
        run_listed_details_job(
            write_landing_tables(tmp_path), lake, lake.warehouse(), MONDAY
        )


def test_ingest_resumes_from_checkpoint_without_rewriting_batches(lake):
    responses = create_df(
        "detail_payloads", [detail_response(appid) for appid in (5, 4, 3, 2, 1, 1)]
    )
    ingest = BatchIngest(lake, batch_size=2)
    ingest.run(responses, max_batches=1)
    assert rows(ingest.checkpoints(), "remaining", "next_batch") == [(3, 2)]
    assert values(ingest.remaining(), "appid") == [3, 4, 5]
    initial_mtimes = get_parquet_mtimes(lake.root)

    with stopping_at(files, "publish"):
        BatchIngest(lake, batch_size=2).run(responses, max_batches=1)
    assert values(BatchIngest(lake).batches(), "appid") == [1, 2]

    # This attempt writes its batch but fails before appending the checkpoint.
    with stopping_at(VersionedTable, "append"):
        BatchIngest(lake, batch_size=2).run(responses, max_batches=1)
    committed_files = set(lake.details_history().read().inputFiles())

    ingest = BatchIngest(lake, batch_size=2)
    ingest.run(responses)
    assert rows(ingest.batches(), "appid", "batch_num") == [
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 2),
        (5, 3),
    ]
    assert rows(ingest.checkpoints(), "remaining", "next_batch") == [(0, 4)]
    assert committed_files < set(lake.details_history().read().inputFiles())
    final_mtimes = get_parquet_mtimes(lake.root)
    assert initial_mtimes.items() <= final_mtimes.items()

    BatchIngest(lake, batch_size=2).run(responses)
    assert get_parquet_mtimes(lake.root) == final_mtimes


def test_late_responses_are_appended_to_run_in_new_batches(lake):
    def ingest(*appids: int, max_batches: int | None = None) -> list[tuple]:
        job = BatchIngest(lake, batch_size=2)
        job.run(create_df("detail_payloads", map(detail_response, appids)), max_batches)
        return rows(job.batches(), "appid", "batch_num")

    assert ingest(5, 6, 7, max_batches=1) == [(5, 1), (6, 1)]
    assert ingest(2, 5, 6, 7) == [(2, 3), (5, 1), (6, 1), (7, 2)]
    assert ingest(1, 2, 5, 6, 7, max_batches=1) == [
        (1, 4),
        (2, 3),
        (5, 1),
        (6, 1),
        (7, 2),
    ]


def build_expected_record(response: dict) -> dict:
    try:
        envelope = json.loads(response["body"])[str(response["appid"])]
        if envelope["success"] is True and isinstance(envelope["data"], dict):
            return envelope["data"]
    except (ValueError, TypeError, KeyError):
        pass
    return {"name": response["name"], "store_appid": response["appid"]}


def test_ingested_batches_match_python_reference(spark, samples, tmp_path):
    sample_rows = pq.read_table(
        samples / "sf0.01" / "detail_payloads.parquet"
    ).to_pylist()
    edge_cases = [
        row | {"fetch_id": -row["fetch_id"]}
        for row in EdgeCaseTableGenerator(seed=2).tables()["detail_payloads"]
    ]
    expected = {
        (
            row["collector_id"],
            monday_of(row["fetched_at"]),
            row["appid"],
        ): build_expected_record(row)
        for row in sorted(
            sample_rows + edge_cases,
            key=lambda row: (row["fetched_at"], row["fetch_id"]),
        )
        if row["body"] != "null"
    }
    actual = details_batch_ingest(
        spark, write_landing_tables(tmp_path, detail_payloads=sample_rows + edge_cases)
    ).collect()
    assert sorted(row[:3] for row in actual) == sorted(expected)
    for row in actual:
        assert (
            row.batch_num
            == 1
            + sum(key[:2] == row[:2] and key[2] < row.appid for key in expected) // 100
        )
        for name in DETAIL_COLUMNS:
            value = expected[row[:3]].get(name, "nan")
            assert (
                json.loads(row[name]) == value
                if isinstance(value, (list, dict))
                else row[name] == str(value)
            )


def test_resume_plan_treats_only_batches_before_checkpoint_as_complete(lake):
    interrupted, finished, unreadable, unstarted = collectors = range(1, 5)
    lists = [
        list_entry(appid, collector_id=collector)
        for collector in collectors
        for appid in (1, 2, None)
    ]
    logs = [
        log_row(
            "25-01-13-01:00:00,remaining_apps(1).parquet,2", collector_id=interrupted
        ),
        log_row("25-01-13-01:00:00,remaining_apps(0).parquet,2", collector_id=finished),
        log_row("25-01-13-01:00:00,remain", collector_id=unreadable),
    ]
    details = [
        failed_details_row("1.0"),
        failed_details_row(None),
        details_row(2, batch_num=2),
        details_row(1, collector_id=unstarted),
    ]
    plan = plan_resume(
        create_df("app_lists", lists),
        create_df("resume_log", logs),
        create_df("app_details", details),
        lake,
    )
    assert_same_rows(
        plan.select("collector_id", "queue_pos", "batch_num", "appid"),
        [
            (interrupted, 1, 2, 2),
            (unstarted, 1, 1, 1),
            (unstarted, 2, 1, 2),
            (unstarted, 3, 1, None),
        ],
    )
    assert values(
        lake.spark.read.parquet(lake.path("unreadable_logs")), "collector_id"
    ) == [unreadable]


def test_repaired_log_reflects_stored_batches_and_preserves_existing_lines(lake):
    lists = create_df("app_lists", [list_entry(appid) for appid in (1, 2, 2, None)])
    details = create_df(
        "app_details", [details_row(1, batch_num=3, written_at=make_timestamp(61.9))]
    )
    logs = write_checkpoints(
        lists,
        details,
        create_df("resume_log", [log_row("old"), log_row("x", collector_id=2)]),
        lake,
    )
    assert rows(logs, "collector_id", "line_no", "line_text") == [
        (1, 1, "25-01-13-00:01:01,remaining_apps/remaining_apps(2).parquet,4"),
        (1, 2, "old"),
        (2, 1, "x"),
    ]
    assert values(lake.spark.read.parquet(lake.path("remaining_apps")), "appid") == [
        2,
        2,
    ]
