"""Append-only tables written by streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.operators.frames import empty_frame
from shelfline.schemas import BIGINT, struct_of
from shelfline.sources import files


class IncrementalTable:
    """A table with one partition per increment, which makes rewriting an increment idempotent."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root
        self.schema = schema

    def write(self, df: DataFrame, increment_id: int) -> DataFrame:
        """Write one increment and return its rows, read back from storage."""
        folder = f"{self.root}/increment={increment_id}"
        df.write.mode("overwrite").parquet(folder)
        return self.spark.read.schema(self.schema).parquet(folder)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only the increments with an ID less than ``before``.

        Most increments cover a short period, so a date filter can skip most files using Parquet statistics.
        """
        if not files.exists(self.spark, self.root):
            return empty_frame(self.spark, self.schema)
        df = self.spark.read.schema(struct_of(self.schema, increment=BIGINT)).parquet(
            self.root
        )
        return (df if before is None else df.filter(F.col("increment") < before)).drop(
            "increment"
        )
