"""Data marts for dashboards: the genre and category dimensions, and an overview with one row per app."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.feeds import catalog
from shelfline.feeds.children import categories_table, genres_table
from shelfline.functions.text import comma_list, owners_band, whole_number
from shelfline.operators.frames import union_by_name
from shelfline.sources.lake import Lake
from shelfline.sources.tables import read_table, read_tables

_TAG_KEY = ["tag_kind", "tag_id"]


def _tag_mentions(details: DataFrame) -> DataFrame:
    """Deduplicate records and explode their genres and categories, dropping tags with a null id."""
    tag_sources = {
        "category": ("categories", categories_table),
        "genre": ("genres", genres_table),
    }
    mentions_df = union_by_name(
        explode_tags(
            details.select(
                "record_id", "snapshot_date", "store_appid", column
            ).distinct()
        )
        .toDF("snapshot_date", "store_appid", "tag_id", "description")
        .withColumn("tag_kind", F.lit(kind))
        for kind, (column, explode_tags) in tag_sources.items()
    )
    return mentions_df.filter(F.isnotnull("tag_id")).withColumn(
        "appid", whole_number("store_appid")
    )


def build_tag_dimensions(details: DataFrame) -> DataFrame:
    """Return one row per genre and category id, with its most frequent description."""
    # Grouping sets count by description and by app in a single pass over the parsed lists.
    by_description = [*_TAG_KEY, "description"]
    by_app = [*_TAG_KEY, "appid"]
    counts_df = (
        _tag_mentions(details)
        .groupingSets([by_description, by_app], *by_description, "appid")
        .agg(
            F.count("*").alias("mentions"),
            F.min("snapshot_date").alias("first_seen"),
            F.max("snapshot_date").alias("last_seen"),
        )
    )
    sort_key = F.when(
        F.isnotnull("description"), F.struct(-F.col("mentions"), "description")
    )
    return counts_df.groupBy(*_TAG_KEY).agg(
        F.min_by("description", sort_key).alias("description"),
        F.count("description").alias("variant_count"),
        F.count("appid").alias("app_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def app_overview(
    stats: DataFrame, details: DataFrame, app_days: DataFrame | None = None
) -> DataFrame:
    """Return one row per app in the stats feed. Child values are collapsed into the row to avoid join fan-out.

    Pass ``app_days`` to save a scan. It must come from the same stats and include each app's latest day.
    """
    owners_range = owners_band("owners")
    prefiltered_df = catalog.prefilter_to_latest_days(stats, app_days)
    metrics_df = catalog.get_latest_stats(
        prefiltered_df,
        "name",
        "publisher",
        "ccu",
        "owners",
        "price",
        "positive",
        "negative",
    ).select(
        "appid",
        "name",
        "publisher",
        "stats_date",
        "ccu",
        owners_range["low"].alias("owners_low"),
        owners_range["high"].alias("owners_high"),
        whole_number("price").alias("usd_cents"),
        catalog.positive_share().alias("positive_share"),
    )
    latest_details_df = catalog.get_latest_details(
        details, "type", "price_overview", "metacritic", "genres", "categories"
    )
    attributes_df = latest_details_df.withColumn("quote", catalog.local_price()).select(
        "appid",
        "type",
        "quote.currency",
        F.col("quote.final").alias("local_price"),
        catalog.critic_score().alias("critic_score"),
        comma_list(catalog.genre_ids()).alias("genre_ids"),
        comma_list(catalog.category_ids()).alias("category_ids"),
    )
    return metrics_df.join(attributes_df, "appid", "left")


def write_tag_dimensions(details: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the ``tag_dimensions`` table, partitioned by ``tag_kind``, and return it."""
    return lake.overwrite("tag_dimensions", build_tag_dimensions(details), "tag_kind")


def write_app_overview(
    stats: DataFrame, details: DataFrame, lake: Lake, app_days: DataFrame | None = None
) -> DataFrame:
    """Overwrite the ``app_overview`` table and return it."""
    return lake.overwrite("app_overview", app_overview(stats, details, app_days))


def tag_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the genre and category dimensions, with one canonical description per id."""
    return write_tag_dimensions(
        read_table(spark, data_dir, "app_details"), Lake.scratch(spark)
    )


def app_overview_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard table that joins both feeds into one row per app."""
    return write_app_overview(
        *read_tables(spark, data_dir, "app_stats", "app_details"), Lake.scratch(spark)
    )
