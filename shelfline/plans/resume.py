"""Resume interrupted details runs: compute the remaining fetch queue and reconcile checkpoints with stored data."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.feeds.app_lists import (
    BATCH_SIZE,
    ENTRY_ORDER,
    LIST_KEY,
    snapshot_list_key,
    add_entry_positions,
)
from shelfline.feeds.detail_responses import RUN_KEY
from shelfline.feeds.resume_log import (
    get_latest_checkpoints,
    format_log_line,
    remaining_list_path,
)
from shelfline.functions.text import whole_number
from shelfline.operators.frames import repeat_rows
from shelfline.operators.joins import lookup_join, salted_lookup, without
from shelfline.operators.ordering import batch_number
from shelfline.schemas import RESUME_LOG_SCHEMA
from shelfline.sources.lake import Lake
from shelfline.sources.scratch import materialize
from shelfline.sources.tables import read_tables

log = logging.getLogger(__name__)


def remaining_queue(
    app_lists: DataFrame,
    checkpoints: DataFrame,
    details: DataFrame,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Return the entries each unstarted or stopped run still has to fetch, assigned to its next batches.

    Only batches before the checkpoint count as complete, since the checkpointed batch may be partial.
    Duplicate entries are pre-aggregated to one row with a count per input partition before the joins.
    """
    run_states_df = checkpoints.select(
        *snapshot_list_key(), "run_state", F.col("batch_num").alias("start_batch")
    )
    entry_counts_df = (
        app_lists.withColumn("origin", F.spark_partition_id())
        .groupBy(*LIST_KEY, *ENTRY_ORDER, "origin")
        .count()
    )
    open_entries_df = salted_lookup(
        entry_counts_df, run_states_df, LIST_KEY, "left"
    ).filter("run_state is null or run_state = 'stopped'")
    fetched_df = details.groupBy(
        *snapshot_list_key(), whole_number("store_appid").alias("appid")
    ).agg(F.min("batch_num").alias("fetched_in"))
    is_done = (F.col("fetched_in") < F.col("start_batch")).eqNullSafe(True)
    remaining_df = lookup_join(
        open_entries_df, fetched_df, [*LIST_KEY, "appid"], "left"
    ).filter(~is_done)
    entries_df = repeat_rows(
        remaining_df.repartition(*LIST_KEY, "appid", "origin"), "count"
    )
    queue_df = add_entry_positions(
        entries_df.select(*LIST_KEY, *ENTRY_ORDER, "start_batch"), "queue_pos"
    )
    batch_num = (
        F.coalesce("start_batch", F.lit(1)) + batch_number("queue_pos", batch_size) - 1
    )
    return queue_df.select(
        *LIST_KEY, "queue_pos", batch_num.cast("int").alias("batch_num"), *ENTRY_ORDER
    )


def plan_resume(
    app_lists: DataFrame, resume_log: DataFrame, details: DataFrame, lake: Lake
) -> DataFrame:
    """Write the remaining app lists to the ``resume_plan`` table and return them.

    Runs with an unparseable checkpoint are skipped and reported in the ``unreadable_logs`` table.
    """
    checkpoints = get_latest_checkpoints(resume_log)
    unreadable_df = checkpoints.filter(F.col("run_state") == "unreadable").select(
        *RUN_KEY, "line_count"
    )
    skipped_count = lake.overwrite("unreadable_logs", unreadable_df).count()
    if skipped_count:
        log.warning(
            "%d runs have an unreadable checkpoint; see %s",
            skipped_count,
            lake.path("unreadable_logs"),
        )
    return lake.overwrite(
        "resume_plan", remaining_queue(app_lists, checkpoints, details), "list_date"
    )


def write_checkpoints(
    app_lists: DataFrame, details: DataFrame, resume_log: DataFrame, lake: Lake
) -> DataFrame:
    """Prepend a checkpoint line reflecting the stored batches to each run's log, and return all logs.

    The remaining lists are written to ``remaining_apps`` first, so no line in ``resume_logs`` ever
    references a missing list. Records without a batch number are ignored.
    """
    details = details.filter(F.isnotnull("batch_num"))
    entries_df = app_lists.withColumnRenamed("list_date", "snapshot_date")
    last_batches_df = details.groupBy(*RUN_KEY).agg(
        F.max("batch_num").alias("last_batch"), F.max("written_at").alias("logged_at")
    )
    runs_df = materialize(
        last_batches_df.join(entries_df.select(*RUN_KEY).distinct(), RUN_KEY)
    )
    fetched_df = details.select(*RUN_KEY, whole_number("store_appid").alias("appid"))
    expected_df = lookup_join(
        entries_df.filter(F.isnotnull("appid")), runs_df, RUN_KEY, "left_semi"
    )
    remaining_df = lake.overwrite(
        "remaining_apps",
        without(expected_df, fetched_df, [*RUN_KEY, "appid"]),
        "snapshot_date",
    )

    remaining_count = F.coalesce("count", F.lit(0))
    log_line = format_log_line(
        F.col("logged_at"),
        remaining_list_path(remaining_count),
        F.col("last_batch") + (remaining_count > 0).cast("bigint"),
    )
    new_lines_df = runs_df.join(
        remaining_df.groupBy(*RUN_KEY).count(), RUN_KEY, "left"
    ).select(*RUN_KEY, F.lit(1).alias("line_no"), log_line.alias("line_text"))
    existing_lines_df = lookup_join(resume_log, runs_df, RUN_KEY, "left").select(
        *RUN_KEY,
        (F.col("line_no") + F.isnotnull("last_batch").cast("int")).alias("line_no"),
        "line_text"
    )
    log_table = lake.versioned("resume_logs", RESUME_LOG_SCHEMA)
    log_table.overwrite(new_lines_df.union(existing_lines_df))
    return log_table.read()


def details_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed apps left to fetch after an interruption, with their batch assignments."""
    tables = read_tables(spark, data_dir, "app_lists", "resume_log", "app_details")
    return plan_resume(*tables, Lake.scratch(spark))


def resume_log_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair stale and missing checkpoint logs from the batches that were actually stored."""
    tables = read_tables(spark, data_dir, "app_lists", "app_details", "resume_log")
    return write_checkpoints(*tables, Lake.scratch(spark))
