"""Helpers to create, union and repartition DataFrames, and to collect small results used for job planning."""

import datetime as dt
import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from shelfline.functions.columns import ColumnOrName

_SMALL_FILE_ROWS = 10_000
_REPEAT_CHUNK_SIZE = 10_000
_FEW_FILES_PER_TASK = 4
_OPEN_FILES_PER_TASK = 64


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with no rows that the optimizer recognizes as empty."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*columns).filter(F.lit(False))


def small_frame(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as a calendar, using a literal to avoid Python workers."""
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows], default=str)
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(schema)))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times (must be at least 1), exploding in chunks to avoid large arrays."""
    chunks = df.withColumn(
        count_col,
        F.explode(F.sequence(F.col(count_col), F.lit(1), F.lit(-_REPEAT_CHUNK_SIZE))),
    )
    return chunks.withColumn(
        count_col,
        F.explode(F.sequence(F.lit(1), F.least(count_col, F.lit(_REPEAT_CHUNK_SIZE)))),
    ).drop(count_col)


def repartition_by_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to one partition per core, for compute-heavy steps where sizing by bytes gives too few tasks."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_output(df: DataFrame, max_rows: int) -> DataFrame:
    """Repartition ``df`` if writing it would otherwise produce a small file for each of many shuffle partitions."""
    num_files = max(
        df.sparkSession.sparkContext.defaultParallelism, max_rows // _SMALL_FILE_ROWS
    )
    return (
        df.repartition(num_files)
        if 4 * num_files < shuffle_partitions(df.sparkSession)
        else df
    )


def _with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind ``df`` to a copy of its session with ``settings`` applied, leaving concurrent jobs unaffected."""
    spark = df.sparkSession
    view_name = f"shelfline_{uuid.uuid4().hex}"
    new_session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - new_session.conf.getAll.items():
        new_session.conf.set(name, value)
    df.createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def estimate_daily_files(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Estimate the files that a date-partitioned write would produce without a shuffle.

    Returns one row per file with its row count (``rows``), ``aggregates`` and index within its task (``number``).
    """
    task_id = F.spark_partition_id().alias("task")
    files = df.groupBy(task_id, "snapshot_date").agg(
        F.count("*").alias("rows"), *aggregates
    )
    return files.withColumn(
        "number",
        F.row_number().over(Window.partitionBy("task").orderBy("snapshot_date")),
    )


def is_fragmented() -> Column:
    """Return an aggregate over ``estimate_daily_files`` that is true if the files would be too many or too small."""
    num_files = F.count("number")
    num_tasks = F.count_if(F.col("number") == 1)
    has_small_files = (num_files > num_tasks * _FEW_FILES_PER_TASK) & (
        F.sum("rows") < num_files * _SMALL_FILE_ROWS
    )
    return has_small_files | (F.max("number") >= _OPEN_FILES_PER_TASK)


def prepare_daily_write(
    df: DataFrame, needs_rebalance: bool | None = None
) -> DataFrame:
    """Prepare scanned rows, in any order, for a write partitioned by ``snapshot_date``.

    By default, Spark sorts each task's rows by date, which needs many times the input file size in memory.
    Concurrent output writers keep one file open per date instead, avoiding both a sort and a shuffle. Rows are
    rebalanced by date only if the files would be too many or too small; Spark then splits large partitions.
    Checking this costs a scan unless the caller supplies ``needs_rebalance``.
    """
    if needs_rebalance is None:
        needs_rebalance = estimate_daily_files(df).agg(is_fragmented()).first()[0]
    if needs_rebalance:
        return df.hint("rebalance", "snapshot_date")
    return _with_settings(
        df, {"spark.sql.maxConcurrentOutputFileWriters": str(_OPEN_FILES_PER_TASK)}
    )


def distinct_days(
    df: DataFrame, date_col: ColumnOrName = "snapshot_date"
) -> list[dt.date]:
    """Return the distinct dates, oldest first. Only one row per date is collected, regardless of input size."""
    return sorted(row[0] for row in df.select(date_col).distinct().collect())


def latest_day(
    df: DataFrame, date_col: ColumnOrName = "snapshot_date"
) -> dt.date | None:
    """Return the latest date, or None if there are no dates."""
    return df.agg(F.max(date_col)).first()[0]
