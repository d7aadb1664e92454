"""Predict an app's primary genre from its store descriptions."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.feeds.catalog import genre_ids, get_latest_details
from shelfline.functions.text import gap_to_null, strip_tags
from shelfline.models.training import fit_and_score, is_test_app
from shelfline.sources.scratch import materialize, scratch_folder
from shelfline.sources.tables import read_table

_TEXT_COLUMNS = ("short_description", "about_the_game")
# Feature hashing caps the model at this many weights per genre without dropping any words.
_WORD_BUCKETS = 1 << 18


def _word_buckets() -> Column:
    """Return the distinct hash buckets of a record's words, adding an empty token so there is always at least one."""
    text = F.lower(
        F.concat_ws(
            " ", *[strip_tags(gap_to_null(name), " ") for name in _TEXT_COLUMNS]
        )
    )
    words = F.array_append(
        F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0), ""
    )
    buckets = F.transform(
        words, lambda word: F.pmod(F.hash(word), F.lit(_WORD_BUCKETS))
    )
    return F.array_distinct(buckets).cast("array<string>")


def predict_genres(details: DataFrame, model_dir: str) -> DataFrame:
    """Predict the first-listed genre of held-out and unlabelled apps using naive Bayes on their full descriptions."""
    latest_details = get_latest_details(details, "genres", *_TEXT_COLUMNS)
    true_genre = F.get(genre_ids(), 0).alias("true_genre")
    apps = materialize(
        latest_details.select("appid", true_genre, _word_buckets().alias("words"))
    )
    is_training = F.isnotnull("true_genre") & ~is_test_app()
    indexer = StringIndexer(
        inputCol="true_genre", outputCol="label", stringOrderType="alphabetAsc"
    )
    indexer_model = indexer.fit(apps.filter(is_training))
    stages = [
        # Only observed buckets become features. Smoothing over empty ones would penalize rare genres.
        CountVectorizer(
            inputCol="words", outputCol="features", vocabSize=_WORD_BUCKETS
        ),
        NaiveBayes(smoothing=0.3),
        IndexToString(
            inputCol="prediction", outputCol="genre", labels=indexer_model.labels
        ),
    ]
    training = indexer_model.transform(apps.filter(is_training))
    scored = fit_and_score(
        Pipeline(stages=stages), training, apps.filter(~is_training), model_dir, "genre"
    )
    return scored.select(
        "appid", "true_genre", F.col("genre").cast("int").alias("predicted_genre")
    )


def genre_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the primary genre from store descriptions to impute missing or unparseable genres."""
    return predict_genres(
        read_table(spark, data_dir, "app_details"), scratch_folder(spark, "genre-model")
    )
