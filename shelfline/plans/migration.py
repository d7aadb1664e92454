"""Migrate the string-typed details snapshots to formats other tools can read: standard JSON and typed columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.feeds.catalog import platforms, recommendation_count, release
from shelfline.functions.dates import written_day
from shelfline.functions.literals import as_canonical_json
from shelfline.functions.text import gap_to_null, is_gap, text_flag, whole_number
from shelfline.operators.latest import deduplicate_by_id
from shelfline.schemas import NESTED_COLUMNS
from shelfline.sources.lake import Lake
from shelfline.sources.tables import read_table


def migrate_to_json(details: DataFrame, lake: Lake) -> tuple[DataFrame, DataFrame]:
    """Write deduplicated records to ``details_json``, partitioned by week, with nested columns as compact JSON.

    Unparseable values, other than missing-value placeholders, become null and are quarantined in
    ``unconverted_text``. Returns both tables. Those values are first written to a map column on their record,
    so the conversion runs once and a failure before the quarantine table is written loses no data.
    """
    raw_values = F.array(*NESTED_COLUMNS)
    converted_df = deduplicate_by_id(details, "record_id").withColumn(
        "json", F.transform(raw_values, as_canonical_json)
    )
    failed_values = F.zip_with(
        raw_values,
        "json",
        lambda text, json: F.when(json.isNull() & ~is_gap(text), text),
    )
    unconverted_map = F.map_filter(
        F.map_from_arrays(F.lit(NESTED_COLUMNS), failed_values),
        lambda _, text: text.isNotNull(),
    )
    json_columns = {
        name: F.col("json")[index] for index, name in enumerate(NESTED_COLUMNS)
    }
    migrated_df = converted_df.withColumns(
        {"unconverted": unconverted_map, **json_columns}
    ).drop("json")

    written_df = lake.overwrite("details_json", migrated_df, "snapshot_date")
    quarantine_df = written_df.select(
        "record_id",
        "snapshot_date",
        F.explode("unconverted").alias("column_name", "text"),
    )
    return written_df.drop("unconverted"), lake.overwrite(
        "unconverted_text", quarantine_df
    )


def typed_details(details: DataFrame) -> DataFrame:
    """Return deduplicated records with strings parsed into nulls, numbers, booleans and a release date."""
    parsed_df = details.withColumns({"on": platforms(), "release": release()})
    return parsed_df.select(
        "record_id",
        "snapshot_date",
        whole_number("store_appid").alias("appid"),
        gap_to_null("type").alias("type"),
        gap_to_null("name").alias("name"),
        whole_number("required_age").alias("required_age"),
        text_flag("is_free").alias("is_free"),
        *[
            F.col("on")[platform].alias(f"on_{platform}")
            for platform in ("windows", "mac", "linux")
        ],
        recommendation_count().alias("recommendation_count"),
        "release.coming_soon",
        written_day("release.date").alias("released_on"),
    ).distinct()


def write_typed_details(details: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the ``details_typed`` table, partitioned by week, and return it."""
    return lake.overwrite("details_typed", typed_details(details), "snapshot_date")


def nested_text_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the stored snapshots from Python literals to JSON and return the converted columns."""
    migrated_df, _ = migrate_to_json(
        read_table(spark, data_dir, "app_details"), Lake.scratch(spark)
    )
    return migrated_df.select("record_id", *NESTED_COLUMNS)


def details_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw string details snapshots into a typed table."""
    return write_typed_details(
        read_table(spark, data_dir, "app_details"), Lake.scratch(spark)
    )
