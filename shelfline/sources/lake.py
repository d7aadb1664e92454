"""The data lake in which jobs store their tables and step completion markers.

Callers choose only the root. Every job names its own tables under it, so no job can overwrite a folder
of unrelated data.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfline.schemas import (
    DETAILS_HISTORY_SCHEMA,
    NUMBERED_LISTS_SCHEMA,
    STATS_HISTORY_SCHEMA,
)
from shelfline.sources import files
from shelfline.sources.scratch import scratch_folder
from shelfline.sources.versioned import BucketedTable, DatedTable, VersionedTable
from shelfline.sources.warehouse import ParquetWarehouse, validate_table_name


@dataclass(frozen=True)
class Lake:
    """Provides access to the tables under ``root``, a folder on storage that all executors share."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        if set(self.root) & set("*?[]{}"):
            raise ValueError(f"Spark would read this folder as a pattern: {self.root}")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the shared scratch folder."""
        return cls(spark, scratch_folder(spark, "lake"))

    def path(self, name: str) -> str:
        """Return the path of the table ``name``."""
        return f"{self.root}/{validate_table_name(name)}"

    def overwrite(self, name: str, df: DataFrame, *partition_columns: str) -> DataFrame:
        """Overwrite a plain Parquet table and read it back. Use only for tables that a rerun can rebuild."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_columns).parquet(self.path(name))
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*df.columns)
        )

    def versioned(self, name: str, schema: StructType) -> VersionedTable:
        """Open a versioned table, for merge targets that must survive an interrupted write."""
        return VersionedTable(self.spark, self.path(name), schema)

    def dated(
        self, name: str, schema: StructType, day_column: str = "snapshot_date"
    ) -> DatedTable:
        """Open a versioned table whose date partitions can be read and replaced individually."""
        return DatedTable(self.spark, self.path(name), schema, day_column)

    def bucketed(self, name: str, schema: StructType, *keys: str) -> BucketedTable:
        """Open a versioned table whose hash buckets on ``keys`` can be read and replaced individually."""
        return BucketedTable(self.spark, self.path(name), schema, keys)

    def stats_history(self) -> DatedTable:
        """Open the daily stats snapshots, which include both landed records and those decoded from pages."""
        return self.dated("stats", STATS_HISTORY_SCHEMA)

    def details_history(self) -> DatedTable:
        """Open the weekly details snapshots, which include both landed records and those decoded by any job."""
        return self.dated("details", DETAILS_HISTORY_SCHEMA)

    def app_lists(self) -> DatedTable:
        """Open the daily app lists, which come from the stats feed and drive the details feed."""
        return self.dated("app_lists", NUMBERED_LISTS_SCHEMA, "list_date")

    def warehouse(self) -> ParquetWarehouse:
        """Return the default warehouse, used when no database is configured."""
        return ParquetWarehouse(self.spark, self.path("warehouse"))

    def unused_folders(self) -> list[str]:
        """List the unreferenced folders of all versioned tables, including those of streaming jobs."""

        def list_table_paths(folder: str) -> list[str]:
            return [
                f"{folder}/{name}"
                for name in files.list_names(self.spark, folder)
                if name.isidentifier()
            ]

        top_level_paths = list_table_paths(self.root)
        candidates = top_level_paths + [
            path for folder in top_level_paths for path in list_table_paths(folder)
        ]
        roots = [
            path for path in candidates if files.exists(self.spark, f"{path}/manifests")
        ]
        return [
            path
            for root in roots
            for path in VersionedTable(self.spark, root, StructType()).unused_folders()
        ]

    def is_done(self, step: str) -> bool:
        """Return whether an earlier run completed ``step``."""
        return files.exists(self.spark, f"{self.root}/done/{step}")

    def mark_done(self, step: str) -> None:
        """Write a completion marker to record that all output of ``step`` has been written."""
        files.write_text(self.spark, f"{self.root}/done/{step}", "")
