"""Resume every unfinished details run until its queue is empty, loading the five details tables after each pass."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.feeds.app_lists import BATCH_SIZE
from shelfline.feeds.children import DETAILS_TABLES
from shelfline.feeds.detail_responses import REQUEST_KEY, RUN_KEY, get_weekly_answers
from shelfline.feeds.resume_log import get_latest_checkpoints
from shelfline.functions.dates import monday_of
from shelfline.operators.frames import empty_frame, union_by_name
from shelfline.operators.joins import lookup_join, without
from shelfline.operators.ordering import batch_number, with_row_number
from shelfline.plans.batch_ingest import QUEUE_SCHEMA, CheckpointStore
from shelfline.plans.details_job import (
    BATCH_SCHEMA,
    details_table_name,
    load_details_tables,
)
from shelfline.plans.histories import import_details, is_decoded
from shelfline.schemas import INT, struct_of
from shelfline.sources.lake import Lake
from shelfline.sources.scratch import materialize_with_count, release
from shelfline.sources.tables import Tables, read_table, read_tables
from shelfline.sources.warehouse import Warehouse

_INPUT_TABLES = ("app_lists", "resume_log", "app_details", "detail_payloads")


class RunCompletion(CheckpointStore):
    """Ingests a record for each open entry in the collectors' app lists as soon as its response has landed.

    Entries with a non-null app id are batched in id order. Batches already stored by the collector count
    as complete, as do runs marked finished in the collector's own log.
    """

    def __init__(self, lake: Lake, batch_size: int = BATCH_SIZE):
        super().__init__(lake, "run_completion", batch_size)

    def run(self, data_dir: Tables, warehouse: Warehouse) -> dt.date | None:
        """Run one pass, then load the full history into the latest week's tables; return that week's Monday, if any.

        Checkpointed runs resume from their saved lists. Entries without a response are deferred to a later pass.
        """
        app_lists, resume_log, details, responses = read_tables(
            self.spark, data_dir, *_INPUT_TABLES
        )
        import_details(details, self.history)
        entries_df = _with_match_flag(
            self._queue(app_lists, resume_log),
            get_weekly_answers(responses),
            REQUEST_KEY,
            "is_answered",
        )
        is_open = F.col("is_open")
        is_answered = F.col("is_answered")
        self._sit(
            entries_df.withColumns(
                {"due": is_open & is_answered, "waits": is_open & ~is_answered}
            ),
            responses,
        )

        latest_week = max(map(monday_of, self.history.days()), default=None)
        if latest_week:
            load_details_tables(self.history, warehouse, latest_week)
        return latest_week

    def batch_report(
        self, app_lists: DataFrame, warehouse: Warehouse, week: dt.date | None
    ) -> DataFrame:
        """Report added rows, waiting entries and table totals for each batch in the app lists or the week's tables."""
        batch_counts_df = (
            _select_list_entries(app_lists)
            .groupBy(*RUN_KEY)
            .agg(
                batch_number(F.count("*"), self.batch_size).cast("int").alias("batches")
            )
        )
        sources = {
            "listed": batch_counts_df.select(
                *RUN_KEY, F.explode(F.sequence(F.lit(1), "batches")).alias("batch_num")
            ),
            "added": self.batches().select(*BATCH_SCHEMA.names),
            "waiting": self.remaining().select(*BATCH_SCHEMA.names),
        }
        for table in DETAILS_TABLES:
            schema = struct_of(
                BATCH_SCHEMA,
                **({table.value_column: INT} if table.value_column else {}),
            )
            sources[table.name] = empty_frame(self.spark, schema)
            if week:
                sources[table.name] = warehouse.read(
                    details_table_name(table, week), schema
                )
        count_sources = {
            "added_rows": "added",
            "waiting_entries": "waiting",
            "raw_rows": "raw",
            "category_rows": "categories",
            "genre_rows": "genres",
        }
        combined_df = union_by_name(
            df.withColumn("part", F.lit(source)) for source, df in sources.items()
        )
        report_df = combined_df.groupBy(*BATCH_SCHEMA.names).agg(
            *[
                F.count_if(F.col("part") == source).alias(name)
                for name, source in count_sources.items()
            ],
            F.sum("final").alias("final_sum"),
            F.sum("score").alias("score_sum"),
        )
        resume_batches_df = (
            self.remaining()
            .groupBy(*RUN_KEY)
            .agg(F.min("batch_num").alias("resume_batch"))
        )
        return lookup_join(report_df, resume_batches_df, RUN_KEY, "left")

    def _queue(self, app_lists: DataFrame, resume_log: DataFrame) -> DataFrame:
        """Build the queue for a pass from saved entries and those of new runs, each with an ``is_open`` flag."""
        finished_runs_df = (
            get_latest_checkpoints(resume_log)
            .filter(F.col("run_state") == "finished")
            .select(*RUN_KEY)
        )
        # A collector may complete entries after they were saved here. Those are neither due nor waiting.
        entries_df = _with_match_flag(
            self.remaining(), finished_runs_df, RUN_KEY, "is_finished"
        ).withColumn("is_saved", F.lit(True))

        # Row numbering scans its input twice, so materialize the entries of new runs and skip it if there are none.
        known_runs_df = finished_runs_df.union(self.checkpoints().select(*RUN_KEY))
        unstarted_df, unstarted_count = materialize_with_count(
            without(_select_list_entries(app_lists), known_runs_df, RUN_KEY)
        )
        if unstarted_count:
            new_entries_df = self._number(unstarted_df).withColumns(
                {"is_finished": F.lit(False), "is_saved": F.lit(False)}
            )
            entries_df = entries_df.unionByName(new_entries_df)
        release(unstarted_df)

        entries_df = _with_match_flag(
            entries_df,
            self.history.read().filter(~is_decoded()),
            BATCH_SCHEMA.names,
            "is_stored",
        )
        is_open = ~F.col("is_finished") & ~F.col("is_stored")
        # One entry per stored batch is enough for a new run's checkpoint to determine where the run ends.
        is_batch_start = (F.col("list_pos") - 1) % self.batch_size == 0
        return entries_df.filter(is_open | F.col("is_saved") | is_batch_start).select(
            *QUEUE_SCHEMA.names, is_open.alias("is_open")
        )

    def _number(self, entries_df: DataFrame) -> DataFrame:
        numbered_df = with_row_number(entries_df, RUN_KEY, ["appid"], "list_pos")
        return numbered_df.withColumn(
            "batch_num", batch_number("list_pos", self.batch_size).cast("int")
        ).select(*QUEUE_SCHEMA.names)


def _select_list_entries(app_lists: DataFrame) -> DataFrame:
    return (
        app_lists.filter(F.isnotnull("appid"))
        .withColumnRenamed("list_date", "snapshot_date")
        .select(*REQUEST_KEY)
    )


def _with_match_flag(
    entries_df: DataFrame, lookup_df: DataFrame, join_keys: list[str], flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether each entry has a match in ``lookup_df`` on ``join_keys``."""
    return lookup_join(
        entries_df,
        lookup_df.select(*join_keys, F.lit(True).alias(flag_column)).distinct(),
        join_keys,
        "left",
    ).fillna({flag_column: False})


def details_run_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one pass with responses for half of the apps and another with all responses; return the batch report."""
    tables = {name: read_table(spark, data_dir, name) for name in _INPUT_TABLES}
    lake = Lake.scratch(spark)
    initial_responses_df = tables["detail_payloads"].filter(F.hash("appid") < 0)
    RunCompletion(lake).run(
        tables | {"detail_payloads": initial_responses_df}, lake.warehouse()
    )
    restarted_job = RunCompletion(lake)
    week = restarted_job.run(tables, lake.warehouse())
    return restarted_job.batch_report(tables["app_lists"], lake.warehouse(), week)
