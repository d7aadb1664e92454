"""Base class and helpers for streaming jobs: a file source, a checkpoint and an idempotent batch handler.

Rows can arrive days late and must not be dropped, so watermarks are not used. Instead, each job merges
micro-batches into its tables in a way that is independent of arrival order. The tables are the only
state, and a batch reads and rewrites only the date partitions and hash buckets it affects.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfline.schemas import LANDED_TABLE_SCHEMAS
from shelfline.sources import files
from shelfline.sources.scratch import scratch_folder
from shelfline.sources.tables import read_table
from shelfline.sources.versioned import Progress, VersionedTable

FILES_PER_INCREMENT = 10_000


class StreamJob(ABC):
    """Incrementally updates the tables under ``root`` from the given ``columns`` of the landing table ``source``."""

    source: ClassVar[str]
    columns: ClassVar[Sequence[str]] = ("*",)

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream before it reaches ``apply``. Returns it unchanged by default."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a prepared batch into the tables. Must be idempotent: a failed batch is retried with the same rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's currently stored result."""

    def start(
        self,
        landing_dir: str,
        every: str | None = None,
        max_files: int = FILES_PER_INCREMENT,
    ) -> StreamingQuery:
        """Start a query that processes new files and stops, or keeps polling at the interval ``every`` if given.

        A backlog is processed in batches of up to ``max_files`` files to limit the work lost on failure.
        """
        reader = self.spark.readStream.schema(LANDED_TABLE_SCHEMAS[self.source])
        # The default maxFileAge skips files that are over a week older than the newest file.
        reader = reader.options(
            recursiveFileLookup=True, maxFilesPerTrigger=max_files, maxFileAge="36500d"
        )
        prepared_df = self.prepare(reader.parquet(landing_dir).select(*self.columns))
        writer = prepared_df.writeStream.foreachBatch(self.apply)
        triggered_writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return triggered_writer.option(
            "checkpointLocation", f"{self.root}/checkpoint"
        ).start()

    def catch_up(self, landing_dir: str) -> None:
        """Process all new files, blocking until done."""
        self.start(landing_dir).awaitTermination()


def has_applied(table: VersionedTable, batch_id: int) -> bool:
    """Return whether this batch or a later one has been committed to the table."""
    return table.progress.get("increment", -1) >= batch_id


def increment_progress(batch_id: int) -> Progress:
    """Build the progress metadata that records a batch ID in the same commit as its rows."""
    return {"increment": batch_id}


def append_idempotently(table: VersionedTable, df: DataFrame, batch_id: int) -> None:
    """Append a batch's rows unless an earlier attempt already committed them before failing."""
    if not has_applied(table, batch_id):
        table.append(df, increment_progress(batch_id))


def _id_range_partition(df: DataFrame, num_partitions: int) -> Column:
    """Return a zero-based partition index that splits a landing table into similarly sized ingest ID ranges."""
    ingest_id = F.col("fetch_id" if "fetch_id" in df.columns else "record_id")
    bounds = (
        df.agg(
            F.percentile_approx(
                ingest_id, [i / num_partitions for i in range(num_partitions)], 100
            )
        ).first()[0]
        or []
    )
    return sum(((ingest_id > bound).cast("int") for bound in bounds[1:]), F.lit(0))


def replay(
    job_type: type[StreamJob], spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table through a new job in ingestion order, restarting the job between batches."""
    source_df = read_table(spark, data_dir, job_type.source).select(*job_type.columns)
    root = scratch_folder(spark, "replay")
    source_df.withColumn(
        "part", _id_range_partition(source_df, num_batches)
    ).write.partitionBy("part").parquet(f"{root}/waiting")
    for name in files.list_names(spark, f"{root}/waiting"):
        files.publish(spark, f"{root}/waiting/{name}", f"{root}/landing/{name}")
        job_type(spark, root).catch_up(f"{root}/landing")
    return job_type(spark, root).result()
