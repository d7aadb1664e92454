"""Predict list prices from store metadata to identify apps priced differently from their peers."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfline.feeds import catalog
from shelfline.feeds.listings import (
    REQUIREMENTS_SCHEMA,
    split_language_list,
    parse_size_mb,
)
from shelfline.functions.columns import clamp
from shelfline.functions.literals import parse_literal
from shelfline.functions.text import strip_tags, whole_number
from shelfline.models.training import (
    feature_vector,
    fit_and_score,
    is_test_app,
    ridge_regression,
)
from shelfline.schemas import BIGINT, struct_of
from shelfline.sources.scratch import materialize, scratch_folder
from shelfline.sources.tables import read_tables

_TRAIT_BUCKETS = 256
# Log of the maximum price that the stats feed can represent.
_MAX_LOG_CENTS = 42.0


def _build_features(details: DataFrame) -> DataFrame:
    """Build per-app features: ``scope`` (numeric proxies for production size) and ``traits`` (type and main genre)."""
    columns = (
        "type",
        "genres",
        "categories",
        "screenshots",
        "supported_languages",
        "pc_requirements",
    )
    min_requirements = strip_tags(
        parse_literal("pc_requirements", REQUIREMENTS_SCHEMA)["minimum"]
    )
    latest_details = catalog.get_latest_details(details, *columns).withColumn(
        "minimum", min_requirements
    )
    numeric_features = {
        "languages": F.array_size(split_language_list()),
        "screenshots": F.array_size(
            parse_literal("screenshots", ArrayType(struct_of(id=BIGINT)))
        ),
        "categories": F.array_size(catalog.category_ids()),
        "memory": parse_size_mb("Memory", F.col("minimum")),
        "storage": parse_size_mb("Storage", F.col("minimum")),
    }
    traits = F.array(
        "type",
        F.concat_ws(" ", F.lit("genre"), F.get(catalog.genre_ids(), 0).cast("string")),
    )
    log_features = {
        name: F.log1p(feature) for name, feature in numeric_features.items()
    }
    return latest_details.select(
        "appid", feature_vector(log_features).alias("scope"), traits.alias("traits")
    )


def predict_list_prices(
    stats: DataFrame, details: DataFrame, model_dir: str
) -> DataFrame:
    """Predict the US list price, in cents, of held-out paid apps using a regression on log price."""
    prices = catalog.get_latest_stats(stats, "initialprice").withColumn(
        "true_cents", whole_number("initialprice")
    )
    apps = materialize(
        prices.select("appid", "true_cents")
        .filter("true_cents > 0")
        .join(_build_features(details), "appid")
    )
    stages = [
        HashingTF(
            inputCol="traits", outputCol="trait_flags", numFeatures=_TRAIT_BUCKETS
        ),
        VectorAssembler(inputCols=["scope", "trait_flags"], outputCol="features"),
        ridge_regression(),
    ]
    train_df = apps.filter(~is_test_app()).withColumn("label", F.log("true_cents"))
    predictions = fit_and_score(
        Pipeline(stages=stages), train_df, apps.filter(is_test_app()), model_dir
    )
    cents = F.exp(clamp(F.col("prediction"), 0.0, _MAX_LOG_CENTS))
    return predictions.select(
        "appid", "true_cents", F.round(cents, 2).alias("predicted_cents")
    )


def list_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict US list prices from store metadata that contains no price information."""
    tables = read_tables(spark, data_dir, "app_stats", "app_details")
    return predict_list_prices(*tables, scratch_folder(spark, "price-model"))
