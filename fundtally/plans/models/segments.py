"""Segment assessors by scoring behaviour using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    row_number,
    stddev_pop,
)

from fundtally.functions.ratings import review_score
from fundtally.session import materialize
from fundtally.sinks.outputs import RESULT, Output, OutputFolder
from fundtally.sources.tables import Source, read_table

NUM_SEGMENTS = 4
MIN_SCORED_REVIEWS = 5
MAX_ITERATIONS = 50
TOLERANCE = 1e-3
SEED = 1


def assessor_segments(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    segments: int = NUM_SEGMENTS,
) -> DataFrame:
    """Cluster assessors by the mean and standard deviation of their scores. Segment 0 has the lowest mean.

    The segment centroids and sizes are published as ``centres``.
    """
    clustered = cluster_assessors(
        compute_assessor_features(
            read_table(spark, source, "assessments", "assessor_id")
        ),
        segments,
    )
    with OutputFolder(spark, output).new_version() as version:
        centroids = version.write("centres", summarize_clusters(clustered))
        # Safe to broadcast: there is at most one centroid per segment.
        segmented = clustered.join(
            broadcast(centroids.select("cluster", "segment")), "cluster"
        )
        return version.write(RESULT, segmented.drop("cluster"))


def compute_assessor_features(assessments: DataFrame) -> DataFrame:
    """Return the score mean and population standard deviation of each assessor with enough scored reviews."""
    return (
        assessments.select("assessor_id", review_score().alias("score"))
        .dropna()
        .groupBy("assessor_id")
        .agg(
            count("*").alias("scored_reviews"),
            avg("score").alias("mean_score"),
            stddev_pop("score").alias("score_sd"),
        )
        .filter(col("scored_reviews") >= MIN_SCORED_REVIEWS)
    )


def cluster_assessors(
    assessor_features: DataFrame, segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Add each assessor's k-means ``cluster``. Both features are in rating points, so neither is scaled."""
    points = materialize(assessor_features).withColumn(
        "features", array_to_vector(array("mean_score", "score_sd"))
    )
    # Spark's k-means needs at least two distinct points.
    if len(points.select("mean_score", "score_sd").distinct().take(2)) < 2:
        return assessor_features.withColumn("cluster", lit(0))
    kmeans = KMeans(
        k=segments,
        seed=SEED,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        predictionCol="cluster",
    )
    return kmeans.fit(points).transform(points).drop("features")


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """Return each cluster's centroid, number of ``assessors``, and ``segment`` index by ascending mean score."""
    centroids = clustered.groupBy("cluster").agg(
        avg("mean_score").alias("mean_score"),
        avg("score_sd").alias("score_sd"),
        count("*").alias("assessors"),
    )
    return centroids.withColumn(
        "segment", row_number().over(Window.orderBy("mean_score", "score_sd")) - 1
    )
