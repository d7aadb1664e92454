"""Main pipeline: run the stats job, then run the details job on the resulting app lists."""

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.feeds.app_lists import BATCH_SIZE
from shelfline.feeds.detail_responses import (
    RUN_KEY,
    to_history_rows,
    get_latest_answers,
    with_identity,
)
from shelfline.functions.dates import dated_table_name, day_of, monday_of, week_start
from shelfline.operators.frames import latest_day
from shelfline.operators.joins import lookup_join
from shelfline.operators.ordering import batch_number
from shelfline.plans.app_lists import read_day_lists
from shelfline.plans.details_job import WEEK, load_details_tables
from shelfline.plans.histories import upsert_decoded_records
from shelfline.plans.stats_job import run_stats_job
from shelfline.schemas import BIGINT, DATE, TEXT, struct_of
from shelfline.sources.lake import Lake
from shelfline.sources.loads import split_into_loads
from shelfline.sources.scratch import materialize, release
from shelfline.sources.tables import read_table
from shelfline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The outcome stored for each app list entry that received a response.
_ENTRY_OUTCOME_SCHEMA = struct_of(
    collector_id=BIGINT,
    snapshot_date=DATE,
    list_pos=BIGINT,
    outcome=TEXT,
    identity=struct_of(store_appid=BIGINT, name=TEXT),
)
_ENTRY_OUTCOMES_TABLE = "list_receipts"


def _batch_num() -> Column:
    return batch_number("list_pos", BATCH_SIZE).cast("int").alias("batch_num")


def _read_run_responses(
    spark: SparkSession, data_dir: str, run_date: dt.date
) -> DataFrame:
    fetch_date = day_of("fetched_at")
    return read_table(spark, data_dir, "detail_payloads").filter(
        (fetch_date >= run_date) & (fetch_date < monday_of(run_date) + WEEK)
    )


def run_listed_details_job(
    data_dir: str, lake: Lake, warehouse: Warehouse, run_date: dt.date
) -> None:
    """Upsert a details history record for each answered entry in the day's lists, then load the week's five tables.

    Uses responses fetched from ``run_date`` to the end of its week. Raises ``MissingAppListError`` if the
    stats job has not written that day's lists.
    """
    entries = (
        read_day_lists(lake, run_date)
        .filter(F.isnotnull("appid"))
        .withColumn("batch_num", _batch_num())
    )
    week = monday_of(run_date)
    history = lake.details_history()
    latest_responses = get_latest_answers(
        _read_run_responses(lake.spark, data_dir, run_date)
    )
    matched_entries = with_identity(
        lookup_join(entries, latest_responses.drop("name"), ["collector_id", "appid"])
    )
    records = materialize(
        to_history_rows(matched_entries, "list_pos", "outcome", "identity")
    )
    upsert_decoded_records(history, records, [week])
    lake.dated(_ENTRY_OUTCOMES_TABLE, _ENTRY_OUTCOME_SCHEMA).replace_days(
        records.select(*_ENTRY_OUTCOME_SCHEMA.names), [week]
    )
    release(records)
    load_details_tables(history, warehouse, week, until=week)


def run_both_feeds(
    stats_dir: str,
    details_dir: str,
    lake: Lake,
    warehouse: Warehouse,
    run_date: dt.date,
    force: bool = False,
) -> None:
    """Run both feeds in order. Unless ``force`` is set, skip a feed that has no new data since its last run."""

    def build_step_name(feed: str, responses: DataFrame) -> str:
        loads = split_into_loads(responses, F.lit(run_date), "fetch_id")
        return "_".join(
            [dated_table_name(feed, run_date), *(load.extent for load in loads)]
        )

    pages = read_table(lake.spark, stats_dir, "stats_pages").filter(
        F.col("snapshot_date") == run_date
    )
    stats_step = build_step_name("stats", pages)
    # New stats pages may change the app lists, so they must also trigger a rerun of the details step.
    details_step = f"{build_step_name('details', _read_run_responses(lake.spark, details_dir, run_date))}_after_{stats_step}"
    steps = {
        stats_step: lambda: run_stats_job(stats_dir, lake, warehouse, [run_date]),
        details_step: lambda: run_listed_details_job(
            details_dir, lake, warehouse, run_date
        ),
    }
    for step, run_step in steps.items():
        if lake.is_done(step) and not force:
            log.info("%s is already complete", step)
        else:
            run_step()
            lake.mark_done(step)


def entry_outcomes(lists: DataFrame, lake: Lake) -> DataFrame:
    """Return the batch number and outcome (detail, stub or unanswered) of each entry in the lists used by a run."""
    entries = lists.withColumns(
        {"snapshot_date": week_start("list_date"), "list_name": F.col("name")}
    )
    stored_outcomes = lake.dated(_ENTRY_OUTCOMES_TABLE, _ENTRY_OUTCOME_SCHEMA).read()
    outcome = (
        F.when(F.isnull("outcome"), "unanswered")
        .when(F.col("outcome") == "detail", "detail")
        .otherwise("stub")
    )
    return entries.join(stored_outcomes, [*RUN_KEY, "list_pos"], "left").select(
        "collector_id",
        _batch_num(),
        "appid",
        "list_name",
        outcome.alias("outcome"),
        "identity.*",
    )


def both_feeds_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both feeds for the latest Monday with landed pages and return the outcome of each list entry."""
    lake = Lake.scratch(spark)
    run_date = latest_day(
        read_table(spark, data_dir, "stats_pages").filter(
            F.weekday("snapshot_date") == 0
        )
    )
    if run_date:
        run_both_feeds(data_dir, data_dir, lake, lake.warehouse(), run_date)
    return entry_outcomes(lake.app_lists().read(), lake)
