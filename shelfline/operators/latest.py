"""Select the latest or top rows per key, reducing the data before the shuffle.

Each task shuffles only its local top rows, regardless of key skew. Aggregates do this through partial
aggregation. For a row number that is filtered immediately, Spark plans a partial ``WindowGroupLimit`` before
the shuffle, as long as the limit is below ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType

from shelfline.functions.columns import ColumnOrName

_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampNTZType)


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``."""
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Tied rows must be exact duplicates."""
    value_fields = [field for field in df.schema if field.name not in keys]
    if len(order_by) == 1 and all(
        isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in value_fields
    ):
        # Fixed-width values allow hash aggregation, which is faster than the sort required otherwise.
        latest = df.groupBy(*keys).agg(
            *[
                F.max_by(field.name, order_by[0]).alias(field.name)
                for field in value_fields
            ]
        )
    else:
        latest = top_per_group(
            df, keys, [F.desc(name) for name in order_by], 1, "_position"
        )
    return latest.select(*df.columns)


def deduplicate_by_id(df: DataFrame, id_col: str) -> DataFrame:
    """Keep one row per ``id_col``, treating the rest as duplicates. Unlike ``distinct``, this avoids hashing text."""
    return top_per_group(df, [id_col], [id_col], 1, "_position").drop("_position")


def aggregate_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Compute ``latest_per_key`` as an aggregation, supporting streams and ``aggregates`` over all rows of a key.

    An aggregate replaces the column of the same name.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_winner")
    agg_exprs = [column.alias(name) for name, column in aggregates.items()]
    return (
        df.groupBy(*keys)
        .agg(latest_row, *agg_exprs)
        .select(*keys, "_winner.*", *aggregates)
    )
