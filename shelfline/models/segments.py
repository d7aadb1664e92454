"""Cluster apps into segments by reviews, player counts and playtime."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.feeds.catalog import get_latest_stats
from shelfline.sources.lake import Lake
from shelfline.sources.scratch import materialize_with_count
from shelfline.sources.tables import read_table

MEASURES = ("positive", "negative", "ccu", "average_forever", "average_2weeks")
_APPS_PER_PARTITION = 500_000
_MIN_PARTITIONS = 4


def _standardize_features(apps: DataFrame) -> DataFrame:
    """Add ``features``: the measures scaled to zero mean and unit variance, with constant measures set to 0."""
    # Round the moments for reproducibility: the last digits of a distributed sum vary between runs.
    moments = apps.agg(
        *[
            F.array(F.round(F.avg(name), 9), F.round(F.stddev_pop(name), 9))
            for name in MEASURES
        ]
    ).first()
    scaled = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(MEASURES, moments)
    ]
    return apps.withColumn("features", array_to_vector(F.array(*scaled)))


def segment_apps(
    stats: DataFrame, lake: Lake, num_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Assign each app a segment using k-means on its log-transformed, standardized ``MEASURES``.

    Also writes each segment's size and centroid, in the original units, to the ``segment_centres`` table.
    """
    valid_df = get_latest_stats(stats, *MEASURES).filter(
        " and ".join(f"{name} >= 0" for name in MEASURES)
    )
    apps, count = materialize_with_count(
        valid_df.select("appid", *[F.log1p(name).alias(name) for name in MEASURES])
    )
    if count:
        features_df = _standardize_features(apps)
        # Initial centroids are sampled by partition and row position, so make both deterministic.
        num_partitions = max(_MIN_PARTITIONS, count // _APPS_PER_PARTITION)
        train_df = features_df.repartition(
            num_partitions, "appid"
        ).sortWithinPartitions("appid")
        # Spark's block solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(
            k=num_segments, seed=seed, tol=0.01, solver="row", predictionCol="segment"
        )
        assigned = kmeans.fit(train_df).transform(features_df)
    else:
        assigned = apps.withColumn("segment", F.lit(0))

    centroid = [F.expm1(F.avg(name)).alias(name) for name in MEASURES]
    lake.overwrite(
        "segment_centres",
        assigned.groupBy("segment").agg(F.count("*").alias("app_count"), *centroid),
    )
    return assigned.select("appid", "segment")


def app_engagement_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the catalog into six segments of apps with similar engagement."""
    return segment_apps(read_table(spark, data_dir, "app_stats"), Lake.scratch(spark))
