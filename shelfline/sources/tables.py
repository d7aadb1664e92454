"""Read the landed tables using their declared schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfline.schemas import LANDED_TABLE_SCHEMAS

# The directory of the landed tables, or a mapping from table name to a DataFrame to use instead.
Tables = str | Mapping[str, DataFrame]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a landed table's Parquet file or folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: Tables, name: str) -> DataFrame:
    """Read a landed table, matching columns by name: missing columns are null and undeclared ones are dropped."""
    if isinstance(data_dir, Mapping):
        return data_dir[name].select(*LANDED_TABLE_SCHEMAS[name].names)
    return spark.read.schema(LANDED_TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: Tables, *names: str) -> list[DataFrame]:
    """Read several landed tables with ``read_table``."""
    return [read_table(spark, data_dir, name) for name in names]


def read_with_merged_schema(
    spark: SparkSession, data_dir: Tables, name: str
) -> DataFrame:
    """Read a table with the merged schema of all its files, for data exploration."""
    if isinstance(data_dir, Mapping):
        return data_dir[name]
    return spark.read.option("mergeSchema", True).parquet(table_path(data_dir, name))
