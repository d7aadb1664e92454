"""Genre and store category analytics: co-occurrence, frequent itemsets and game similarity."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.feeds.catalog import category_ids, genre_ids, get_latest_details
from shelfline.functions.text import comma_list
from shelfline.operators.frames import empty_frame
from shelfline.operators.similarity import nearest_neighbours
from shelfline.schemas import BIGINT, DOUBLE, INT, TEXT, struct_of
from shelfline.sources.scratch import materialize
from shelfline.sources.tables import Tables, read_table

_FREQUENT_ITEMSET_SCHEMA = struct_of(
    category_ids=TEXT, set_size=INT, app_count=BIGINT, support=DOUBLE
)


def compute_tag_affinity(details: DataFrame) -> DataFrame:
    """Compute confidence and lift for each co-occurring genre and category, over apps with both tag types."""
    apps = get_latest_details(details, "genres", "categories")
    # A null ID acts as a wildcard, so one aggregation yields pair counts, both marginals and the app total.
    for name, ids in {"genre_id": genre_ids(), "category_id": category_ids()}.items():
        ids_with_wildcard = F.when(
            F.array_size(name) > 0, F.array_append(name, F.lit(None))
        )
        apps = apps.withColumn(name, ids).withColumn(name, ids_with_wildcard)
    pairs = apps.withColumn("genre_id", F.explode("genre_id")).withColumn(
        "category_id", F.explode("category_id")
    )
    counts = materialize(
        pairs.groupBy("genre_id", "category_id").agg(F.count("*").alias("pair_apps"))
    )

    any_genre = F.isnull("genre_id")
    any_category = F.isnull("category_id")
    genre_counts = counts.filter(any_category).select(
        "genre_id", F.col("pair_apps").alias("genre_apps")
    )
    category_counts = counts.filter(any_genre).select(
        "category_id", F.col("pair_apps").alias("category_apps")
    )
    total_apps = counts.filter(any_genre & any_category).select("pair_apps").scalar()
    confidence = F.col("pair_apps") / F.col("genre_apps")
    return (
        counts.join(genre_counts, "genre_id")
        .join(category_counts, "category_id")
        .select(
            *counts.columns,
            "genre_apps",
            "category_apps",
            confidence.alias("confidence"),
            (confidence * total_apps / F.col("category_apps")).alias("lift"),
        )
    )


def find_frequent_category_sets(
    details: DataFrame, min_support: Fraction = Fraction(1, 50)
) -> DataFrame:
    """Use FP-growth to find category sets that meet ``min_support`` among apps with at least one category."""
    baskets = materialize(
        get_latest_details(details, "categories").select(category_ids().alias("items"))
    )
    non_empty_baskets = baskets.filter(F.array_size("items") > 0)
    total_apps = non_empty_baskets.count()
    if not total_apps:
        return empty_frame(details.sparkSession, _FREQUENT_ITEMSET_SCHEMA)
    # Spark converts support back to a count; subtracting 0.5 keeps floating-point error from changing that count.
    adjusted_support = (math.ceil(total_apps * min_support) - 0.5) / total_apps
    return (
        FPGrowth(itemsCol="items", minSupport=adjusted_support)
        .fit(non_empty_baskets)
        .freqItemsets.select(
            comma_list("items").alias("category_ids"),
            F.array_size("items").alias("set_size"),
            F.col("freq").alias("app_count"),
            (F.col("freq") / total_apps).alias("support"),
        )
    )


def find_similar_games(
    details: DataFrame, top_k: int = 5, min_similarity: float = 0.5
) -> DataFrame:
    """Find up to ``top_k`` nearest neighbours per game by exact Jaccard similarity of genres and categories."""
    games = get_latest_details(details, "type", "genres", "categories").filter(
        F.col("type") == "game"
    )
    # Genre and category IDs can collide, so encode genres as even tags and categories as odd tags.
    genres = F.transform(genre_ids(), lambda genre_id: genre_id.cast("bigint") * 2)
    categories = F.transform(
        category_ids(), lambda category_id: category_id.cast("bigint") * 2 + 1
    )
    items = games.select(
        F.col("appid").alias("id"), F.concat(genres, categories).alias("tags")
    )
    matches = nearest_neighbours(items, top_k, min_similarity)
    return matches.toDF("appid", "similar_appid", "match_pos", "similarity")


def genre_category_affinity(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Measure the association between store categories and genres."""
    return compute_tag_affinity(read_table(spark, data_dir, "app_details"))


def category_frequent_sets(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Find frequent itemsets of store categories with at least 2% support."""
    return find_frequent_category_sets(read_table(spark, data_dir, "app_details"))


def similar_games(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Suggest up to five similar games for every game."""
    return find_similar_games(read_table(spark, data_dir, "app_details"))
