"""Ingest details runs in numbered batches, with checkpoints so that a later attempt can resume.

A batch is identified by a column in the details history; writing each batch separately would create one
file per 100 records. Each attempt (the ``sitting`` column) commits its records, saves the remaining lists
under its attempt number and writes its checkpoints last. If it fails before checkpointing, the next
attempt detects the committed records and does not duplicate them::

    <job>/remaining_apps/<attempt>/
    <job>/checkpoints/
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.feeds.app_lists import BATCH_SIZE
from shelfline.feeds.detail_responses import (
    REQUEST_KEY,
    RUN_KEY,
    to_history_rows,
    get_latest_answers,
    get_weekly_answers,
)
from shelfline.operators.frames import distinct_days, empty_frame, union_by_name
from shelfline.operators.joins import lookup_join, without
from shelfline.operators.latest import latest_per_key
from shelfline.operators.ordering import batch_number, with_row_number
from shelfline.plans.histories import upsert_decoded_records, is_decoded
from shelfline.schemas import (
    BIGINT,
    DATE,
    DETAIL_COLUMNS,
    INT,
    TIMESTAMP_NTZ,
    TEXT,
    struct_of,
)
from shelfline.sources.lake import Lake
from shelfline.sources.scratch import materialize, release
from shelfline.sources.tables import read_table
from shelfline.sources.versioned import VersionedTable

_RUN_SCHEMA = struct_of(collector_id=BIGINT, snapshot_date=DATE)
QUEUE_SCHEMA = struct_of(_RUN_SCHEMA, appid=BIGINT, batch_num=INT, list_pos=BIGINT)
CHECKPOINT_SCHEMA = struct_of(
    _RUN_SCHEMA,
    sitting=INT,
    logged_at=TIMESTAMP_NTZ,
    list_path=TEXT,
    remaining=BIGINT,
    next_batch=INT,
)


class CheckpointStore:
    """Stores a job's remaining app lists and checkpoint log in the lake directory ``name``."""

    def __init__(self, lake: Lake, name: str, batch_size: int = BATCH_SIZE):
        self.spark = lake.spark
        self.root = lake.path(name)
        self.batch_size = batch_size
        self.history = lake.details_history()
        self._log = VersionedTable(
            lake.spark, f"{self.root}/checkpoints", CHECKPOINT_SCHEMA
        )

    def checkpoints(self) -> DataFrame:
        """Return the latest checkpoint for each started run. A run is complete when ``remaining`` is zero."""
        return latest_per_key(self._log.read(), RUN_KEY, ["sitting"])

    def remaining(self) -> DataFrame:
        """Return the unprocessed entries of incomplete runs."""
        if not self._log.version:
            return empty_frame(self.spark, QUEUE_SCHEMA)
        return self.spark.read.schema(QUEUE_SCHEMA).parquet(
            self._remaining_path(self._log.version)
        )

    def batches(self) -> DataFrame:
        """Return the decoded records that belong to a batch."""
        records = self.history.read().filter(is_decoded() & F.isnotnull("batch_num"))
        return records.select(*REQUEST_KEY, "batch_num", *DETAIL_COLUMNS)

    def _sit(self, queue: DataFrame, responses: DataFrame) -> None:
        """Run one attempt: ingest the ``due`` entries, save the deferred ones (``waits``) and checkpoint each run."""
        queue = materialize(queue)
        attempt = self._log.version + 1
        if weeks := distinct_days(queue):
            ingested = self.history.read_days(weeks).filter(is_decoded())
            pending = without(
                queue.filter("due"), ingested, [*REQUEST_KEY, "batch_num"]
            )
            latest_responses = get_latest_answers(responses).filter(
                F.col("snapshot_date").isin(weeks)
            )
            upsert_decoded_records(
                self.history,
                to_history_rows(lookup_join(pending, latest_responses, REQUEST_KEY)),
                weeks,
            )
            queue.filter("waits").select(*QUEUE_SCHEMA.names).write.mode(
                "overwrite"
            ).parquet(self._remaining_path(attempt))

            first_pending_batch = F.min(F.when(F.col("waits"), F.col("batch_num")))
            checkpoints = queue.groupBy(*RUN_KEY).agg(
                F.lit(attempt).alias("sitting"),
                F.localtimestamp().alias("logged_at"),
                F.lit(self._remaining_path(attempt)).alias("list_path"),
                F.count_if("waits").alias("remaining"),
                F.coalesce(first_pending_batch, F.max("batch_num") + 1).alias(
                    "next_batch"
                ),
            )
            self._log.append(checkpoints)
        release(queue)

    def _remaining_path(self, attempt: int) -> str:
        return f"{self.root}/remaining_apps/{attempt}"


class BatchIngest(CheckpointStore):
    """Ingests every answered request in batches per run (one collector and week), without needing an app list."""

    def __init__(self, lake: Lake, batch_size: int = BATCH_SIZE):
        super().__init__(lake, "ingest", batch_size)

    def run(self, responses: DataFrame, max_batches: int | None = None) -> None:
        """Start new runs and resume incomplete ones, processing up to ``max_batches`` batches per run.

        Apps whose first response arrives after their run has started are appended in additional batches.
        """
        is_due = (
            F.lit(True)
            if max_batches is None
            else F.col("batch_num") < F.col("next_batch") + max_batches
        )
        self._sit(
            self._queue(responses).withColumns({"due": is_due, "waits": ~is_due}),
            responses,
        )

    def _queue(self, responses: DataFrame) -> DataFrame:
        """Return the pending entries of all runs, each with its batch number and the batch its run resumes from."""
        remaining = self.remaining()
        known_requests = union_by_name(
            [
                remaining.withColumn("open", F.col("batch_num")),
                self.batches().select(*REQUEST_KEY, "batch_num"),
            ]
        )
        run_progress = known_requests.groupBy(*RUN_KEY).agg(
            F.min("open").alias("first_open"), F.max("batch_num").alias("last_batch")
        )
        new_requests = without(
            get_weekly_answers(responses).select(*REQUEST_KEY).distinct(),
            known_requests,
            REQUEST_KEY,
        )
        queue = lookup_join(
            union_by_name(
                [
                    remaining,
                    with_row_number(new_requests, RUN_KEY, ["appid"], "list_pos"),
                ]
            ),
            run_progress,
            RUN_KEY,
            "left",
        )
        last_batch = F.zeroifnull("last_batch")
        new_batch_num = (last_batch + batch_number("list_pos", self.batch_size)).cast(
            "int"
        )
        next_batch = F.coalesce("first_open", last_batch + 1).alias("next_batch")
        return queue.withColumn(
            "batch_num", F.coalesce("batch_num", new_batch_num)
        ).select(*QUEUE_SCHEMA.names, next_batch)


def details_batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed responses, stopping after the first batch and then resuming. Return the batched records."""
    responses = read_table(spark, data_dir, "detail_payloads")
    lake = Lake.scratch(spark)
    BatchIngest(lake).run(responses, max_batches=1)
    resumed_job = BatchIngest(lake)
    resumed_job.run(responses)
    return resumed_job.batches()
