"""Test that RunCompletion scans the app lists once, prunes completed entries and still checkpoints every run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.frames import union_by_name
from shelfline.plans.run_completion import RunCompletion
from shelfline.schemas import LANDED_TABLE_SCHEMAS
from shelfline.sources.lake import Lake
from tests.compare import assert_same_rows, rows
from tests.costs import measuring
from tests.landed import (
    MONDAY,
    detail_response,
    details_row,
    create_df,
    list_entry,
    log_row,
)

FINISHED_LOG_LINE = "25-01-13-01:00:00,remaining_apps(0).parquet,1"


def generate_app_list(spark: SparkSession, num_entries: int) -> DataFrame:
    """Generate a synthetic app list for a single run."""
    app_list_df = (
        spark.range(num_entries)
        .toDF("appid")
        .withColumns({"collector_id": F.lit(1), "list_date": F.lit(MONDAY)})
    )
    return union_by_name([create_df("app_lists", []), app_list_df])


def run_completion_job(
    lake: Lake, batch_size: int = 100, **tables: DataFrame
) -> RunCompletion:
    job = RunCompletion(lake, batch_size)
    job.run(
        {name: create_df(name, []) for name in LANDED_TABLE_SCHEMAS} | tables,
        lake.warehouse(),
    )
    return job


def test_app_lists_of_finished_runs_are_scanned_once(spark, lake):
    app_lists_df = lake.overwrite("lists", generate_app_list(spark, 1000))
    with measuring(spark) as metrics:
        job = run_completion_job(
            lake,
            app_lists=app_lists_df,
            resume_log=create_df("resume_log", [log_row(FINISHED_LOG_LINE)]),
        )
    assert metrics.read_rows < 1100
    assert rows(job.checkpoints()) == rows(job.remaining()) == []


def test_stored_batch_is_queued_as_single_entry(spark, lake, monkeypatch):
    captured_queues = []
    monkeypatch.setattr(
        RunCompletion,
        "_sit",
        lambda job, queue_df, responses_df: captured_queues.append(queue_df),
    )
    details_df = create_df(
        "app_details", [details_row(1, batch_num=batch_num) for batch_num in (1, 3)]
    )
    run_completion_job(
        lake, app_lists=generate_app_list(spark, 250), app_details=details_df
    )
    assert rows(captured_queues[0].groupBy("batch_num", "waits").count()) == [
        (1, False, 1),
        (2, True, 100),
        (3, False, 1),
    ]


def test_runs_completed_by_collectors_get_final_checkpoint_despite_nulls_and_duplicates(
    lake,
):
    appids = (1, 1, 2, 3, 4, 5, None)
    collector_ids = (1, 2, 3, None)
    app_lists_df = create_df(
        "app_lists",
        [
            list_entry(appid, collector_id=collector_id)
            for appid in appids
            for collector_id in collector_ids
        ],
    )
    stored_details = [
        details_row(1, batch_num=batch_num) for batch_num in (1, 2, 3, 3, None)
    ]
    responses = [
        detail_response(appid, collector_id=collector_id)
        for appid in (1, 2, 4)
        for collector_id in collector_ids
    ]
    landing_tables = {
        "app_lists": app_lists_df,
        "detail_payloads": create_df("detail_payloads", responses * 2),
    }
    checkpoint_columns = ["collector_id", "remaining", "next_batch"]

    job = run_completion_job(
        lake, 2, **landing_tables, app_details=create_df("app_details", stored_details)
    )
    assert_same_rows(
        job.checkpoints().select(*checkpoint_columns),
        [(1, 0, 4), (2, 2, 2), (3, 2, 2), (None, 2, 2)],
    )

    stored_details += [
        details_row(3, collector_id=3, batch_num=batch_num) for batch_num in (2, 3)
    ]
    finished_log_df = create_df(
        "resume_log", [log_row(FINISHED_LOG_LINE, collector_id=2)]
    )
    job = run_completion_job(
        lake,
        2,
        **landing_tables,
        app_details=create_df("app_details", stored_details),
        resume_log=finished_log_df
    )
    assert_same_rows(
        job.checkpoints().select(*checkpoint_columns),
        [(1, 0, 4), (2, 0, 4), (3, 0, 4), (None, 2, 2)],
    )
    assert rows(job.remaining(), "collector_id", "appid") == [(None, 3), (None, 5)]
    assert job.batches().count() == 12


def test_empty_tables_produce_no_checkpoints(lake):
    assert rows(run_completion_job(lake).checkpoints()) == []
