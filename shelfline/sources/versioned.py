"""Parquet tables with atomic commits, which a job can read and then replace without losing rows on failure.

Overwriting a folder deletes the old files before the new ones are in place, which is unsafe for a merge:
the old files are its only copy of the state. So every write goes to a new folder, and a small manifest,
published last, lists the folders that make up the table::

    root/data/write=<id>/[<day column>=<day>/ or part=<day>_<bucket>/]part-*.parquet
    root/manifests/<version>.json

A table supports one writer at a time. Nothing is deleted here; ``unused_folders`` lists what can be removed.
"""

import datetime as dt
import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.operators.frames import empty_frame
from shelfline.sources import files

Progress = Mapping[str, int | str]

_MAX_BUCKETS = 256
WRITES_PER_MERGE = 16


class VersionedTable:
    """An unpartitioned table with atomic overwrites and appends.

    ``progress`` holds the writer's metadata about the table's contents, such as the loads merged so far.
    It is committed atomically with the rows, so a restarted job can rely on it.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root
        self.schema = schema
        names = files.list_names(spark, f"{root}/manifests")
        manifest = (
            json.loads(files.read_text(spark, f"{root}/manifests/{names[-1]}"))
            if names
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.progress: Progress = manifest.get("progress", {})
        self._folders: list[str] = manifest.get("folders", [])

    def read(self) -> DataFrame:
        """Read the committed rows. The result is empty before the first write."""
        return self._scan(self._folders)

    def overwrite(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Replace the table's contents with ``df``, which may be derived from ``read``."""
        self._commit(self._write(df), progress)

    def append(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Atomically append ``df`` without modifying existing files."""
        self._commit(self._folders + self._write(df), progress)

    def unused_folders(self) -> list[str]:
        """List the folders of replaced or uncommitted writes, for a retention job to delete while no writer runs."""
        referenced = set(self._folders)
        partitioned_writes = {
            folder.split("/")[0] for folder in self._folders if "/" in folder
        }
        writes = files.list_names(self.spark, f"{self.root}/data")
        folders = [
            folder
            for write in writes
            for folder in (
                self._subfolders(write) if write in partitioned_writes else [write]
            )
        ]
        return [
            f"{self.root}/data/{folder}"
            for folder in folders
            if folder not in referenced
        ]

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", f"{self.root}/data"
        )
        return reader.parquet(
            *[f"{self.root}/data/{folder}" for folder in folders]
        ).select(*self.schema.names)

    def _write(self, df: DataFrame) -> list[str]:
        folder = _new_folder()
        df.write.parquet(f"{self.root}/data/{folder}")
        return [folder]

    def _subfolders(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in files.list_names(self.spark, f"{self.root}/data/{folder}")
        ]

    def _commit(self, folders: list[str], progress: Progress | None) -> None:
        version = self.version + 1
        progress = {**self.progress, **(progress or {})}
        temp_path = f"{self.root}/manifests/_{uuid.uuid4().hex}"
        files.write_text(
            self.spark,
            temp_path,
            json.dumps({"version": version, "progress": progress, "folders": folders}),
        )
        files.publish(
            self.spark, temp_path, f"{self.root}/manifests/{version:012d}.json"
        )
        self.version, self.progress, self._folders = version, progress, folders


class DatedTable(VersionedTable):
    """A versioned table whose date partitions can be read and replaced individually.

    If set, ``rows_per_file`` limits the number of rows in each output file.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        day_column: str = "snapshot_date",
        rows_per_file: int = 0,
    ):
        super().__init__(spark, root, schema)
        self.day_column = day_column
        self.rows_per_file = rows_per_file

    def days(self) -> list[dt.date]:
        """Return the dates of the non-empty partitions, oldest first."""
        return sorted({_parse_folder_date(folder) for folder in self._folders})

    def read_days(self, days: Iterable[dt.date]) -> DataFrame:
        """Read the partitions for ``days`` without listing or opening any other folder."""
        requested_days = set(days)
        return self._scan(
            [
                folder
                for folder in self._folders
                if _parse_folder_date(folder) in requested_days
            ]
        )

    def replace_days(
        self,
        df: DataFrame,
        days: Iterable[dt.date],
        progress: Progress | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Drop the partitions for ``days`` and append all rows of ``df``, regardless of date, in one commit.

        ``verify`` receives the written rows before the commit, and may raise to abort it and keep the existing rows.
        """
        new_folders = self._write(df)
        if verify:
            verify(self._scan(new_folders))
        self._commit(self._other_folders(days) + new_folders, progress)

    def drop_days(self, days: Iterable[dt.date]) -> None:
        """Drop the partitions for ``days``."""
        self._commit(self._other_folders(days), None)

    def _other_folders(self, days: Iterable[dt.date]) -> list[str]:
        excluded_days = set(days)
        return [
            folder
            for folder in self._folders
            if _parse_folder_date(folder) not in excluded_days
        ]

    def _write(self, df: DataFrame) -> list[str]:
        folder = _new_folder()
        writer = df.write.option("maxRecordsPerFile", self.rows_per_file)
        writer.partitionBy(self.day_column).parquet(f"{self.root}/data/{folder}")
        return self._subfolders(folder)


class Part(NamedTuple):
    """A partition identified by date and hash bucket. ``day`` is None if the table isn't partitioned by date."""

    day: dt.date | None
    bucket: int

    @classmethod
    def named(cls, name: str) -> "Part":
        """Parse a partition from a folder name or a value of ``BucketedTable.part``."""
        day, _, bucket = name.rpartition("=")[2].rpartition("_")
        return cls(dt.date.fromisoformat(day) if day else None, int(bucket))


class BucketedTable(VersionedTable):
    """A versioned table partitioned by a hash of ``keys``, and optionally by date, to limit what a merge rewrites.

    The bucket count is fixed when the table is created: one per cluster core, up to a limit.

    Streaming jobs append to the same partitions repeatedly. Whenever a partition has ``WRITES_PER_MERGE``
    folders in one *tier*, they are compacted into one folder in the next tier. Both the file count per
    partition and write amplification then grow only logarithmically with the number of writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        day_column: str | None = None,
    ):
        super().__init__(spark, root, schema)
        self.progress = {
            "buckets": min(spark.sparkContext.defaultParallelism, _MAX_BUCKETS),
            **self.progress,
        }
        self._keys = keys
        self._day = [day_column] if day_column else []

    def part(self) -> Column:
        """Return an expression for a row's partition name."""
        return F.concat_ws(
            "_",
            *self._day,
            F.pmod(F.xxhash64(*self._keys), F.lit(self.progress["buckets"])),
        )

    def stored_parts(self) -> set[Part]:
        """Return the non-empty partitions."""
        return set(map(Part.named, self._folders))

    def parts_of(self, df: DataFrame) -> set[Part]:
        """Collect the partitions that the rows of ``df`` map to. There is at most one per date and bucket."""
        return {
            Part.named(row[0]) for row in df.select(self.part()).distinct().collect()
        }

    def read_parts(self, partitions: set[Part]) -> DataFrame:
        """Read the given partitions without listing or opening any other folder."""
        return self._scan(
            [folder for folder in self._folders if Part.named(folder) in partitions]
        )

    def append(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Atomically append ``df``."""
        self.replace_parts(df, set(), progress)

    def replace_parts(
        self, df: DataFrame, partitions: set[Part], progress: Progress | None = None
    ) -> None:
        """Drop ``partitions`` and append all rows of ``df``, regardless of partition, in one commit."""
        retained_folders = [
            folder for folder in self._folders if Part.named(folder) not in partitions
        ]
        self._commit(self._merge_small(retained_folders + self._write(df)), progress)

    def _merge_small(self, folders: list[str]) -> list[str]:
        """Compact ``folders`` until no partition has a full tier, and return the resulting folders."""
        for tier in count():
            tier_folders = [
                folder for folder in folders if _parse_folder_tier(folder) == tier
            ]
            folder_counts = Counter(map(Part.named, tier_folders))
            to_compact = {
                folder
                for folder in tier_folders
                if folder_counts[Part.named(folder)] >= WRITES_PER_MERGE
            }
            if not to_compact:
                break
            compacted = self._write(self._scan(sorted(to_compact)), tier + 1)
            folders = [
                folder for folder in folders if folder not in to_compact
            ] + compacted
        return folders

    def _write(self, df: DataFrame, tier: int = 0) -> list[str]:
        folder = f"{_new_folder()}-{tier}"
        rebalanced_df = df.select(*self.schema.names, self.part().alias("part")).hint(
            "rebalance", "part"
        )
        rebalanced_df.write.partitionBy("part").parquet(f"{self.root}/data/{folder}")
        return self._subfolders(folder)


def _new_folder() -> str:
    # The "w" prefix prevents partition type inference from parsing an ID such as 12e4 as a number.
    return f"write=w{uuid.uuid4().hex}"


def _parse_folder_tier(folder: str) -> int:
    return int(folder.partition("/")[0].partition("-")[2] or 0)


def _parse_folder_date(folder: str) -> dt.date:
    return dt.date.fromisoformat(folder.rpartition("=")[2])
