"""Impute critic scores from player reviews for the many apps that have no critic rating."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.feeds import catalog
from shelfline.functions.columns import clamp
from shelfline.functions.text import whole_number
from shelfline.models.training import (
    feature_vector,
    fit_and_score,
    is_test_app,
    ridge_regression,
)
from shelfline.sources.scratch import materialize, scratch_folder
from shelfline.sources.tables import read_tables


def impute_critic_scores(
    stats: DataFrame, details: DataFrame, model_dir: str
) -> DataFrame:
    """Predict a critic score from 0 to 100 for held-out apps and apps with no score."""
    latest_stats = catalog.get_latest_stats(
        stats, "positive", "negative", "initialprice"
    )
    latest_details = catalog.get_latest_details(
        details, "type", "metacritic"
    ).withColumn("score", catalog.critic_score())
    review_count = catalog.review_count()
    features = {
        # Smooth with a prior of three positive reviews and one negative, so a single review can't dominate.
        "positive_share": (F.col("positive") + 3.0) / (review_count + 4.0),
        "reviews": F.log1p(review_count),
        "list_price": F.log1p(whole_number("initialprice")),
        "is_game": F.col("type") == "game",
    }
    true_score = F.when(F.col("score").between(0, 100), F.col("score")).alias(
        "true_score"
    )
    joined = latest_stats.join(latest_details, "appid")
    apps = materialize(
        joined.select("appid", true_score, feature_vector(features).alias("features"))
    )

    is_training = F.isnotnull("true_score") & ~is_test_app()
    training = apps.filter(is_training).withColumn("label", F.col("true_score"))
    scored = fit_and_score(
        ridge_regression(), training, apps.filter(~is_training), model_dir
    )
    score = clamp(F.col("prediction"), 0.0, 100.0)
    return scored.select(
        "appid", "true_score", F.round(score, 2).alias("predicted_score")
    )


def critic_score_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate critic scores from player reviews and store metadata."""
    tables = read_tables(spark, data_dir, "app_stats", "app_details")
    return impute_critic_scores(*tables, scratch_folder(spark, "critic-model"))
