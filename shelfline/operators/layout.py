"""Deduplicate stored records and repartition them into a few large files per day, using a single shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.operators.frames import small_frame
from shelfline.operators.latest import deduplicate_by_id
from shelfline.schemas import DATE, INT, struct_of

ROWS_PER_FILE = 4_000_000
_FEWEST_ROWS_PER_FILE = 50_000

# A record with more duplicates than this could overload the task that writes its file.
_HARMLESS_COPIES = 10_000
_PROBE_BUCKETS = 256
_DAY_FILES_SCHEMA = struct_of(snapshot_date=DATE, _first_file=INT, _files=INT)


def _count_records_per_day(df: DataFrame) -> DataFrame:
    """Count distinct ``records`` per day and flag skew from duplicates as ``is_flooded``. This shuffles every id."""
    has_id = F.isnotnull("record_id")
    id_counts = df.groupBy("snapshot_date", "record_id").count()
    return id_counts.groupBy("snapshot_date").agg(
        F.sum(F.when(has_id, 1).otherwise(F.col("count"))).alias("records"),
        F.bool_or(has_id & (F.col("count") > _HARMLESS_COPIES)).alias("is_flooded"),
    )


def _hash_bucket(key: str | None) -> Column:
    """Return the hash bucket of a row's ``key``, falling back to its ``record_id``."""
    return F.pmod(
        F.xxhash64(F.coalesce(key, "record_id") if key else "record_id"),
        F.lit(_PROBE_BUCKETS),
    )


def _count_rows_per_day(df: DataFrame, key: str | None = None) -> DataFrame:
    """Approximate ``_count_records_per_day`` with a few counters per task and day. Counts include duplicates.

    A skewed id or ``key`` shows up as a hash bucket significantly larger than average, listed in ``full_buckets``.
    """
    expected_count = (
        F.sum("count").over(Window.partitionBy("snapshot_date")) / _PROBE_BUCKETS
    )
    is_skewed = (
        F.col("count")
        > expected_count + 5 * F.sqrt(expected_count) + _HARMLESS_COPIES / 2
    )
    buckets = (
        df.groupBy("snapshot_date", _hash_bucket(key).alias("bucket"))
        .count()
        .withColumn("is_full", is_skewed)
    )
    return buckets.groupBy("snapshot_date").agg(
        F.sum("count").alias("records"),
        F.bool_or("is_full").alias("is_flooded"),
        F.collect_list(F.when(F.col("is_full"), F.col("bucket"))).alias("full_buckets"),
    )


class DailyLayout:
    """Plans output files from a DataFrame's record counts per ``snapshot_date``.

    Rows with the same ``record_id`` are duplicates; rows with a null id are all distinct. With ``exact=False``,
    counts include duplicates, which is much cheaper and can only make the files smaller. Unless
    ``rows_per_file`` is set, files are as large as possible while still giving every core one to write.

    Rows with the same date and value in the bigint column ``key`` go to the same file. Hot keys, plus a few
    others in the same hash buckets, match the ``is_crowded`` condition and are spread across files instead.
    """

    def __init__(
        self,
        df: DataFrame,
        rows_per_file: int | None = None,
        exact: bool = True,
        key: str | None = None,
    ):
        if key and exact:
            raise ValueError(
                "a layout by key is planned from row counts; pass exact=False"
            )
        daily_counts = (
            _count_records_per_day(df) if exact else _count_rows_per_day(df, key)
        ).collect()
        self.records_per_day = {day.snapshot_date: day.records for day in daily_counts}
        self.is_flooded = any(day.is_flooded for day in daily_counts)
        self._keys = [key] if key else []
        self.is_crowded = F.lit(False)
        if key and self.is_flooded:
            skewed_dates = [day.snapshot_date for day in daily_counts if day.is_flooded]
            skewed_buckets = sorted(
                {bucket for day in daily_counts for bucket in day.full_buckets}
            )
            self.is_crowded = F.col("snapshot_date").isin(skewed_dates) & _hash_bucket(
                key
            ).isin(skewed_buckets)
            self.is_flooded = any(
                day.is_flooded
                for day in _count_rows_per_day(df.filter(self.is_crowded)).collect()
            )
        rows_per_core = (
            sum(self.records_per_day.values())
            // df.sparkSession.sparkContext.defaultParallelism
        )
        self._rows_per_file = rows_per_file or min(
            max(rows_per_core, _FEWEST_ROWS_PER_FILE), ROWS_PER_FILE
        )

    def arrange(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Deduplicate ``df`` and repartition it into one partition per output file.

        ``df`` must hold the rows that were counted, but may have extra columns. Duplicates are sent to the same
        partition and dropped there. They are removed beforehand only if they would cause skew, which costs a
        second shuffle. ``aggregates`` are added as columns, computed over rows with the same date and key or,
        for null or hot keys, over the duplicates of a single record.
        """
        has_id = F.isnotnull("record_id")
        if self.is_flooded:
            df = deduplicate_by_id(df.filter(has_id), "record_id").union(
                df.filter(~has_id)
            )

        plan, total_files = [], 0
        for day, num_records in sorted(self.records_per_day.items()):
            num_files = -(-num_records // self._rows_per_file)
            plan.append((day, total_files, num_files))
            total_files += num_files
        # The plan has one row per day, so it is small enough to broadcast.
        planned = df.join(
            F.broadcast(small_frame(df.sparkSession, plan, _DAY_FILES_SCHEMA)),
            "snapshot_date",
        )
        group_key = F.coalesce(
            *[F.when(~self.is_crowded, F.col(key)) for key in self._keys], "record_id"
        )
        row_hash = F.when(group_key.isNotNull(), F.hash(group_key)).otherwise(
            F.hash(*df.columns)
        )
        assigned = planned.select(
            *df.columns,
            (F.col("_first_file") + F.pmod(row_hash, "_files")).alias("_file"),
        )

        # Spark buffers each window partition in addition to the sorted rows, so limit it to one group, not a file.
        window = Window.partitionBy(
            *self._keys,
            "snapshot_date",
            "_file",
            group_key if self._keys else "record_id",
        )
        ordered_window = window.orderBy("record_id")
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        is_duplicate = (
            F.lag("record_id").over(ordered_window) == F.col("record_id")
        ).eqNullSafe(True)
        new_cols = {
            "_is_copy": is_duplicate,
            **{name: expr.over(full_window) for name, expr in aggregates.items()},
        }
        flagged = assigned.repartitionById(max(total_files, 1), "_file").withColumns(
            new_cols
        )
        return flagged.filter("not _is_copy").select(*df.columns, *aggregates)
