"""The four child tables of the details snapshots: price, critic score, categories and genres.

None requires a shuffle, and each reads only its own nested column. Duplicate rows and stubs are retained.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from shelfline.operators.unnest import unnest_list, unnest_object
from shelfline.schemas import DETAIL_COLUMNS, INT, TEXT, struct_of
from shelfline.sources.tables import Tables, read_table

# Schemas of the store's price, critic score, category and genre objects.
PRICE_SCHEMA = struct_of(
    currency=TEXT,
    initial=INT,
    final=INT,
    discount_percent=FloatType(),
    initial_formatted=TEXT,
    final_formatted=TEXT,
)
CRITIC_SCORE_SCHEMA = struct_of(score=INT, url=TEXT)
CATEGORY_SCHEMA = struct_of(id=INT, description=TEXT)
GENRE_SCHEMA = struct_of(id=TEXT, description=TEXT)

_WEEK_KEY = ("snapshot_date",)


def genre_id(text: Column) -> Column:
    """Cast a genre id, which the store sends as a string, to int. Return null if it is not a 32-bit integer."""
    return F.when(text.rlike(r"\A *[-+]?[0-9]+ *\z"), text.try_cast("int"))


def raw_table(details: DataFrame, keep: Sequence[str] = _WEEK_KEY) -> DataFrame:
    """Return the raw records with their 33 string columns."""
    return details.select(*keep, *DETAIL_COLUMNS)


def price_table(details: DataFrame, keep: Sequence[str] = _WEEK_KEY) -> DataFrame:
    """Return one row per record with its price, in hundredths of the collector's currency."""
    return unnest_object(
        details,
        "price_overview",
        PRICE_SCHEMA,
        [*keep, "name", "store_appid", "is_free"],
    )


def metacritic_table(details: DataFrame, keep: Sequence[str] = _WEEK_KEY) -> DataFrame:
    """Return one row per record with its critic score."""
    return unnest_object(
        details, "metacritic", CRITIC_SCORE_SCHEMA, [*keep, "name", "store_appid"]
    )


def categories_table(details: DataFrame, keep: Sequence[str] = _WEEK_KEY) -> DataFrame:
    """Explode each record into one row per listed category."""
    return unnest_list(details, "categories", CATEGORY_SCHEMA, [*keep, "store_appid"])


def genres_table(details: DataFrame, keep: Sequence[str] = _WEEK_KEY) -> DataFrame:
    """Explode each record into one row per listed genre."""
    genres = unnest_list(details, "genres", GENRE_SCHEMA, [*keep, "store_appid"])
    return genres.withColumn("genres_id", genre_id(F.col("genres_id")))


@dataclass(frozen=True)
class DetailsTable:
    """One of the five target tables of a details load. ``value_column`` is a child table's main numeric column."""

    name: str
    derive: Callable[..., DataFrame]
    value_column: str | None = None


DETAILS_TABLES = (
    DetailsTable("raw", raw_table),
    DetailsTable("price", price_table, "final"),
    DetailsTable("metacritic", metacritic_table, "score"),
    DetailsTable("categories", categories_table, "categories_id"),
    DetailsTable("genres", genres_table, "genres_id"),
)


def price_overview_unnest(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Build the price table from all stored details snapshots."""
    return price_table(read_table(spark, data_dir, "app_details"))


def metacritic_unnest(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Build the critic score table from all stored details snapshots."""
    return metacritic_table(read_table(spark, data_dir, "app_details"))


def categories_unnest(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Build the categories table from all stored details snapshots."""
    return categories_table(read_table(spark, data_dir, "app_details"))


def genres_unnest(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Build the genres table from all stored details snapshots."""
    return genres_table(read_table(spark, data_dir, "app_details"))
