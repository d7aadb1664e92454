"""Incrementally load details batch files into the raw and child tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.feeds.children import DETAILS_TABLES, DetailsTable
from shelfline.operators.concurrency import run_concurrently
from shelfline.operators.frames import empty_frame, union_by_name
from shelfline.operators.latest import deduplicate_by_id
from shelfline.schemas import APP_DETAILS_SCHEMA
from shelfline.sources.increments import IncrementalTable
from shelfline.streaming.job import StreamJob, replay

_RECORD_KEY = ("record_id", "snapshot_date")


class DetailsLoad(StreamJob):
    """Loads each record into the five details ``tables`` exactly once, even with duplicate or late deliveries."""

    source = "app_details"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schemas = {
            table.name: table.derive(
                empty_frame(spark, APP_DETAILS_SCHEMA), _RECORD_KEY
            ).schema
            for table in DETAILS_TABLES
        }
        self.tables = {
            name: IncrementalTable(spark, f"{root}/{name}", schema)
            for name, schema in schemas.items()
        }

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write new records to the raw table, then write their child rows.

        Records are deduplicated against the raw table itself, reading only the batch's snapshot dates and ID range.
        """
        raw_table, *child_tables = DETAILS_TABLES
        min_id, max_id, snapshot_dates = batch_df.agg(
            F.min("record_id"), F.max("record_id"), F.collect_set("snapshot_date")
        ).first()
        in_batch_range = F.col("record_id").between(min_id, max_id) & F.col(
            "snapshot_date"
        ).isin(snapshot_dates)
        existing_df = (
            self.tables[raw_table.name].read(before=batch_id).filter(in_batch_range)
        )
        new_df = deduplicate_by_id(batch_df, "record_id").join(
            existing_df.select("record_id"), "record_id", "left_anti"
        )
        written_df = self.tables[raw_table.name].write(
            raw_table.derive(new_df, _RECORD_KEY), batch_id
        )

        def write_child_table(child_table: DetailsTable) -> None:
            self.tables[child_table.name].write(
                child_table.derive(written_df, _RECORD_KEY), batch_id
            )

        run_concurrently(self.spark, child_tables, write_child_table)

    def result(self) -> DataFrame:
        """Return each record's price, score, category count and genre count from the five tables."""
        raw_df, price_df, metacritic_df, categories_df, genres_df = (
            table.read() for table in self.tables.values()
        )
        projections = [
            raw_df.select(*_RECORD_KEY, "store_appid"),
            price_df.select(*_RECORD_KEY, "store_appid", "final"),
            metacritic_df.select(*_RECORD_KEY, "store_appid", "score"),
            categories_df.select(
                *_RECORD_KEY, "store_appid", F.lit(True).alias("category")
            ),
            genres_df.select(*_RECORD_KEY, "store_appid", F.lit(True).alias("genre")),
        ]
        return (
            union_by_name(projections)
            .groupBy(*_RECORD_KEY, "store_appid")
            .agg(
                F.max("final").alias("final"),
                F.max("score").alias("score"),
                F.count("category").alias("category_rows"),
                F.count("genre").alias("genre_rows"),
            )
        )


def stream_details_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the details snapshots into the five tables, avoiding a weekly full reload."""
    return replay(DetailsLoad, spark, data_dir)
