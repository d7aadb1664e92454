"""Flatten string columns that contain an object or a list of objects into child tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from shelfline.functions.nested import parse_strict


def unnest_object(
    df: DataFrame, column: str, schema: StructType, keep_columns: Sequence[str]
) -> DataFrame:
    """Return ``keep_columns`` and the object's fields for each input row. The fields are null if parsing fails."""
    return df.select(
        *keep_columns, parse_strict(column, schema).alias("_object")
    ).select(*keep_columns, "_object.*")


def unnest_list(
    df: DataFrame,
    column: str,
    element_schema: StructType,
    keep_columns: Sequence[str],
    outer: bool = False,
) -> DataFrame:
    """Return one row per list element, with ``keep_columns`` and the element's fields as ``<column>_<field>``.

    Rows with an empty or malformed list are dropped, or kept with null fields if ``outer`` is set.
    """
    inline_fn = F.inline_outer if outer else F.inline
    output_columns = [f"{column}_{name}" for name in element_schema.names]
    return df.select(
        *keep_columns,
        inline_fn(parse_strict(column, ArrayType(element_schema))).alias(
            *output_columns
        ),
    )
