"""Row numbers and running aggregates that scale to groups of any size.

A plain window processes each group in a single task. Here, rows are range-partitioned into roughly equal
partitions regardless of group boundaries, and each partition is processed independently. Only one summary
row per partition and group passes through a group-wide window, which computes the partition offsets.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.columns import ColumnOrName, as_column
from shelfline.operators.joins import lookup_join
from shelfline.sources.scratch import materialize


def _range_partition(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    sort_cols = [F.asc_nulls_last(name) for name in columns]
    # Break ties by input partition id so that long runs of equal rows are also split. Unlike a random
    # salt, the partition id is stable across task retries.
    partitioned = df.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        *sort_cols, "_origin"
    )
    sorted_df = partitioned.drop("_origin").sortWithinPartitions(*sort_cols)
    # Every job resamples the range boundaries, so materialize the partitions before reusing them.
    return materialize(
        sorted_df.withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )


def _with_partition_offsets(
    summaries: DataFrame, group_by: Sequence[str], agg_expr: Column
) -> DataFrame:
    """Add ``_before``: ``agg_expr`` over the group's preceding partitions, or null for its first partition.

    Materializing the summaries gives Spark their size, so it can broadcast small ones without shuffling the data.
    """
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return materialize(summaries.withColumn("_before", agg_expr.over(preceding_window)))


def with_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``: a 1-based bigint row number within each group, sorted by ``order_by`` with nulls last."""
    partitioned = _range_partition(df, [*group_by, *order_by])
    keys = [*group_by, "_slice"]
    summaries = partitioned.groupBy(*keys).agg(
        F.min("_row").alias("_first"), F.count("*").alias("_size")
    )
    offsets = _with_partition_offsets(summaries, group_by, F.sum("_size"))
    row_number = F.zeroifnull("_before") + F.col("_row") - F.col("_first") + 1
    return lookup_join(partitioned, offsets, keys, "left").select(
        *df.columns, row_number.alias(output_col)
    )


def _with_partial_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[str], Column],
    value_col: str,
) -> DataFrame:
    """Aggregate ``value_col`` over preceding partitions (``_before``) and this one up to each row (``_within``)."""
    partitioned = _range_partition(df, [*group_by, *order_by])
    keys = [*group_by, "_slice"]
    offsets = _with_partition_offsets(
        partitioned.groupBy(*keys).agg(agg_func(value_col).alias("_whole")),
        group_by,
        agg_func("_whole"),
    )
    running_agg = agg_func(value_col).over(Window.partitionBy(*keys).orderBy("_row"))
    return lookup_join(
        partitioned.withColumn("_within", running_agg), offsets, keys, "left"
    )


def running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the cumulative sum of ``value_col`` per group, including the current row."""
    partials = _with_partial_running_aggregates(
        df, group_by, order_by, F.sum, value_col
    )
    return partials.select(
        *df.columns,
        (F.zeroifnull("_before") + F.zeroifnull("_within")).alias(output_col)
    )


def running_min(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the cumulative minimum of non-null ``value_col`` per group, including the current row."""
    partials = _with_partial_running_aggregates(
        df, group_by, order_by, F.min, value_col
    )
    return partials.select(*df.columns, F.least("_before", "_within").alias(output_col))


def batch_number(row_number: ColumnOrName, batch_size: int) -> Column:
    """Return the 1-based batch for ``row_number``. Given a row count, this is the number of batches needed."""
    return F.call_function(
        "div", as_column(row_number) + (batch_size - 1), F.lit(batch_size)
    )


def exact_median(
    df: DataFrame, group_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the median of non-null ``value_col`` per group, averaging the two middle values for even counts.

    Unlike Spark's ``median``, this does not hold all of a group's distinct values in one task's memory.
    """
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_by, value_col)
        .agg(F.count("*").alias("_rows"))
    )
    ranked = running_total(counts, group_by, [value_col], "_rows", "_last")
    sizes = ranked.groupBy(*group_by).agg(F.sum("_rows").alias("_size"))
    is_middle = (2 * F.col("_last") >= F.col("_size")) & (
        2 * (F.col("_last") - F.col("_rows")) <= F.col("_size")
    )
    return (
        lookup_join(ranked, sizes, group_by)
        .filter(is_middle)
        .groupBy(*group_by)
        .agg(F.avg(value_col).alias(output_col))
    )
