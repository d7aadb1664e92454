"""Test streaming jobs with late, duplicate and out-of-order data, restarting after every micro-batch."""

from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from shelfline import crosscheck
from shelfline.sources import versioned
from shelfline.sources.tables import table_path
from shelfline.streaming.details_load import DetailsLoad
from shelfline.streaming.market_watch import PublisherTotals, RecordLowPrices
from shelfline.streaming.page_ingest import PageIngest
from shelfline.streaming.request_watch import (
    DownloadSittings,
    RequestWindows,
    RetryMatching,
)
from tests.compare import (
    assert_same_rows,
    get_parquet_mtimes,
    query_duckdb,
    rows,
    values,
)
from tests.landed import (
    day,
    detail_response,
    write_landing_tables,
    make_timestamp,
    page_body,
    page_response,
    stats_row,
)
from tests.odd_tables import EdgeCaseTableGenerator
from tests.stops import InjectedFailure

JOBS = {
    "stream_details_incremental_load": DetailsLoad,
    "stream_stats_page_ingest": PageIngest,
    "stream_publisher_totals": PublisherTotals,
    "stream_record_low_prices": RecordLowPrices,
    "stream_request_windows": RequestWindows,
    "stream_download_sittings": DownloadSittings,
    "stream_retry_matching": RetryMatching,
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to one landing file, restarts a job from its checkpoint and reads its result."""

    def run_job(job_type, *input_rows: dict):
        data_dir = write_landing_tables(
            tmp_path, **({job_type.source: input_rows} if input_rows else {})
        )
        job = job_type(spark, str(tmp_path / "job"))
        job.catch_up(table_path(data_dir, job.source))
        return job.result()

    return run_job


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_out_of_order_batches_and_failure_after_write(
    name, deliver, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "WRITES_PER_MERGE", 2)
    job_type = JOBS[name]
    source_rows = EdgeCaseTableGenerator(seed=3).tables()[job_type.source]
    original_apply = job_type.apply

    def apply_then_fail(job, batch_df, batch_id):
        original_apply(job, batch_df, batch_id)
        raise InjectedFailure

    deliver(job_type, *source_rows[0::3])
    with mock.patch.object(job_type, "apply", apply_then_fail), pytest.raises(
        StreamingQueryException
    ):
        deliver(job_type, *source_rows[1::3])
    result_df = deliver(job_type, *source_rows[2::3], *source_rows[:20])

    columns, expected = query_duckdb(
        crosscheck.load_sql_statements()[name], str(tmp_path)
    )
    assert_same_rows(result_df.select(*columns), expected)
    mtimes_before = get_parquet_mtimes(tmp_path / "job")
    deliver(job_type)
    assert get_parquet_mtimes(tmp_path / "job") == mtimes_before


@pytest.mark.parametrize(
    "job_type, row",
    [
        (PageIngest, lambda key, _: page_response(0, page_body(key), collector_id=key)),
        (
            PublisherTotals,
            lambda key, batch_id: stats_row(key, publisher=f"P{key}", ccu=batch_id),
        ),
        (
            RecordLowPrices,
            lambda key, batch_id: stats_row(key, batch_id, price=str(9 - batch_id)),
        ),
        *(
            (
                job_type,
                lambda key, batch_id: detail_response(
                    key, 4000 + batch_id, collector_id=key, body="null"
                ),
            )
            for job_type in (RequestWindows, DownloadSittings, RetryMatching)
        ),
    ],
)
def test_single_row_batch_rewrites_one_bucket_and_uses_no_state_store(
    job_type, row, deliver, tmp_path
):
    files_before = set(
        deliver(job_type, *(row(key, 0) for key in range(20))).inputFiles()
    )
    files_after = set(deliver(job_type, row(7, 1)).inputFiles())
    assert (
        len(files_before - files_after)
        == len(files_after - files_before)
        == 1
        < len(files_before)
    )
    assert not (tmp_path / "job" / "checkpoint" / "state").exists()


def test_publisher_falls_back_to_earlier_date_when_its_latest_app_is_removed(deliver):
    deliver(
        PublisherTotals, stats_row(1, publisher="A"), stats_row(2, on=3, publisher="A")
    )
    assert rows(deliver(PublisherTotals, stats_row(2, on=4, publisher=""))) == [
        ("A", 1, 5, 10, 1, day(0))
    ]


def test_page_uses_latest_valid_response_even_if_it_has_no_rows(deliver):
    oldest, older, latest, invalid = (
        page_response(0, body)
        for body in (page_body(1), page_body(2), '{"a": 1}', "{}")
    )
    assert values(deliver(PageIngest, oldest, invalid), "appid") == [1]
    assert deliver(PageIngest, latest).isEmpty()
    assert deliver(PageIngest, older).isEmpty()


def test_page_backlog_is_appended_file_by_file_without_rewriting_partition(
    spark, tmp_path
):
    for page in range(2):
        data_dir = write_landing_tables(
            tmp_path, stats_pages=[page_response(page, page_body(page))]
        )
    job = PageIngest(spark, str(tmp_path / "job"))
    job.start(table_path(data_dir, job.source), max_files=1).awaitTermination()
    assert values(job.result(), "appid") == [0, 1]
    assert (job.snapshots.version, job.snapshots.unused_folders()) == (2, [])


def test_publisher_is_removed_when_it_has_no_apps_left(deliver):
    assert rows(deliver(PublisherTotals, stats_row(1, publisher="A"))) == [
        ("A", 1, 5, 10, 1, day(0))
    ]
    reassigned_row = stats_row(1, on=1, publisher="B", ccu=None)
    late_row = stats_row(1, on=-1, publisher="C")
    assert rows(deliver(PublisherTotals, reassigned_row, late_row)) == [
        ("B", 1, 0, 10, 1, day(1))
    ]


def test_late_and_corrected_prices_retract_and_restore_alert(deliver):
    expected_alerts = [(1, day(3), 499, 999, day(0))]
    assert (
        rows(
            deliver(
                RecordLowPrices,
                stats_row(1),
                stats_row(1, 1),
                stats_row(1, 3, price="499"),
            )
        )
        == expected_alerts
    )
    assert rows(deliver(RecordLowPrices, stats_row(1, 2, price="199"))) == [
        (1, day(2), 199, 999, day(0))
    ]
    assert (
        rows(deliver(RecordLowPrices, stats_row(1, 2, price="free"))) == expected_alerts
    )


def test_late_request_merges_two_sessions_across_midnight(deliver):
    assert (
        deliver(
            DownloadSittings, detail_response(1, -1801), detail_response(2, 1799)
        ).count()
        == 2
    )
    merged_df = deliver(DownloadSittings, detail_response(3, -1, body="null"))
    assert rows(merged_df) == [
        (1, make_timestamp(-1801), make_timestamp(1799), 3, 1, 2)
    ]


def test_throttled_request_matches_earliest_successful_retry(deliver):
    def match_retries(*responses: dict):
        return rows(
            deliver(RetryMatching, *responses), "answer_fetch_id", "wait_seconds"
        )

    too_early, too_late, at_deadline, earliest_retry = (
        detail_response(1, second) for second in (-1, 599.001, 599, 0.5)
    )
    assert match_retries(detail_response(1, -1, body="null"), too_early, too_late) == [
        (None, None)
    ]
    assert match_retries(at_deadline) == [(at_deadline["fetch_id"], 600.0)]
    assert match_retries(earliest_retry) == [(earliest_retry["fetch_id"], 1.5)]


def test_running_stream_picks_up_new_files(spark, tmp_path):
    first_response = detail_response(1, 299.9, body="\xe9", http_status=None)
    job = RequestWindows(spark, str(tmp_path / "job"))
    query = job.start(
        table_path(
            write_landing_tables(tmp_path, detail_payloads=[first_response]), job.source
        ),
        every="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        write_landing_tables(
            tmp_path,
            detail_payloads=[
                first_response,
                detail_response(2, 300, body="null", http_status=429),
            ],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(job.result()) == [
        (1, make_timestamp(0), 1, 0, 1, 2),
        (1, make_timestamp(300), 1, 1, 0, 4),
    ]
