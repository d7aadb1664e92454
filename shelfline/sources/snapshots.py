"""Read the plain Parquet snapshots that collectors write, one folder per date."""

import datetime as dt
import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.operators.frames import empty_frame
from shelfline.schemas import DATE, struct_of
from shelfline.sources import files

log = logging.getLogger(__name__)

_DATED_FOLDER_PATTERN = r"(?:\w+=)?([0-9]{4}-[0-9]{2}-[0-9]{2})"


def read_snapshots(
    spark: SparkSession, root: str, schema: StructType, until: dt.date | None = None
) -> DataFrame:
    """Read the date folders under ``root``, up to and including ``until``, as ``schema`` plus ``snapshot_date``.

    Folders are named like ``2025-01-13`` or ``snapshot_date=2025-01-13``. File schemas may differ:
    columns are matched by name, missing ones are null and undeclared ones are dropped. Subfolders, such
    as saved lists of remaining apps, are not read.
    """
    matches = (
        re.fullmatch(_DATED_FOLDER_PATTERN, name)
        for name in files.list_names(spark, root)
    )
    end_date = (until or dt.date.max).isoformat()
    folders = [
        f"{root}/{match[0]}" for match in matches if match and match[1] <= end_date
    ]
    if not folders:
        return empty_frame(spark, struct_of(schema, snapshot_date=DATE))
    folder_name = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    snapshot_date = F.right(folder_name, F.lit(len(end_date))).cast("date")
    return (
        spark.read.schema(schema)
        .parquet(*folders)
        .withColumn("snapshot_date", snapshot_date)
    )


def log_row_count(stored_df: DataFrame, description: str) -> int:
    """Log and return the row count of a stored DataFrame, which Spark reads from the Parquet footers."""
    row_count = stored_df.count()
    log.info("%d rows in %s", row_count, description)
    return row_count
