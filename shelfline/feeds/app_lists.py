"""App lists: work queues built from daily stats that tell a collector which apps to fetch from the details feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.operators.ordering import with_row_number
from shelfline.schemas import NUMBERED_LISTS_SCHEMA

BATCH_SIZE = 100
LIST_KEY = ["collector_id", "list_date"]
ENTRY_ORDER = ["appid", "name"]
# Lists are partitioned by date. With the date first, each task covers few dates and writes a few large files.
_DATE_FIRST_LIST_KEY = ["list_date", "collector_id"]


def snapshot_list_key() -> list[Column]:
    """Return the key columns that identify the app list for a stats or details row."""
    return [F.col("collector_id"), F.col("snapshot_date").alias("list_date")]


def add_entry_positions(entries: DataFrame, position_col: str) -> DataFrame:
    """Add per-list row numbers as ``position_col``, ordered by app ID and name. Duplicates and nulls are kept."""
    return with_row_number(entries, _DATE_FIRST_LIST_KEY, ENTRY_ORDER, position_col)


def prepare_lists_for_storage(entries: DataFrame) -> DataFrame:
    """Number the list entries and sort them within each partition for writing."""
    numbered = add_entry_positions(entries.select(*LIST_KEY, *ENTRY_ORDER), "list_pos")
    return numbered.select(*NUMBERED_LISTS_SCHEMA.names).sortWithinPartitions(
        *_DATE_FIRST_LIST_KEY, "list_pos"
    )
