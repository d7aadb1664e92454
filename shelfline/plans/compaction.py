"""Compact the small files of the stats history into fewer, larger files."""

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.layout import ROWS_PER_FILE, DailyLayout
from shelfline.sources.versioned import DatedTable
from shelfline.sources.warehouse import RowCountMismatchError


def _count_rows_and_files(df: DataFrame, suffix: str) -> DataFrame:
    with_file_names = df.select("snapshot_date", F.input_file_name().alias("file"))
    return (
        with_file_names.groupBy("snapshot_date", "file")
        .count()
        .groupBy("snapshot_date")
        .agg(
            F.sum("count").alias(f"rows_{suffix}"),
            F.count("*").alias(f"files_{suffix}"),
        )
    )


def compact_history(
    history: DatedTable,
    days: Iterable[dt.date] | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Compact and deduplicate the partitions for ``days`` (all by default) and return per-day metrics.

    The rewrite is committed only if each day's written row count matches its distinct record count.
    Rows with a null ``record_id`` are not treated as duplicates and are all kept.
    """
    days = history.days() if days is None else list(days)
    original = history.read_days(days)
    layout = DailyLayout(original, rows_per_file)

    def verify_row_counts(written: DataFrame) -> None:
        rows_per_day = dict(written.groupBy("snapshot_date").count().collect())
        for day, expected_count in layout.records_per_day.items():
            if rows_per_day.get(day) != expected_count:
                raise RowCountMismatchError(
                    f"{day}: wrote {rows_per_day.get(day, 0)} rows for {expected_count} records"
                )

    history.replace_days(layout.arrange(original), days, verify=verify_row_counts)

    compacted = history.read_days(days)
    content_metrics = compacted.groupBy("snapshot_date").agg(
        F.count_distinct("appid").alias("app_count"), F.sum("ccu").alias("ccu_sum")
    )
    size_metrics = _count_rows_and_files(original, "before").join(
        _count_rows_and_files(compacted, "after"), "snapshot_date"
    )
    return size_metrics.join(content_metrics, "snapshot_date").select(
        "snapshot_date",
        "rows_before",
        "rows_after",
        "app_count",
        "ccu_sum",
        "files_before",
        "files_after",
    )
