"""Segment salespeople by their activity type distribution."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealmart.concurrency import map_concurrently
from dealmart.functions.columns import null_to_zero
from dealmart.operators.joins import lookup_join
from dealmart.sources.scratch import materialize

# k-means can converge to a poor local optimum, so keep the best of several initializations.
_NUM_INITIALIZATIONS = 3
_MAX_ITERATIONS = 300

logger = logging.getLogger(__name__)


def activity_mixes(
    activities: DataFrame, activity_types: DataFrame, min_activities: int
) -> DataFrame:
    """Compute each user's ``mix``: the fraction of their activities with each type code.

    Only activities of known types are counted. Users with fewer than ``min_activities`` are excluded.
    """
    codes = (
        activity_types.select(F.col("activity_type_key").alias("activity_type_label"))
        .dropna()
        .distinct()
    )
    indexed_codes = codes.withColumns(
        {
            "place": F.row_number().over(Window.orderBy("activity_type_label")),
            "places": F.count("*").over(Window.partitionBy()).cast("int"),
        }
    )
    counts = (
        activities.where(F.isnotnull("user_id"))
        .groupBy("user_id", "activity_type_label")
        .count()
    )
    # The collected list is bounded: one row per user and type code, regardless of activity volume.
    counts_by_index = F.map_from_entries(F.collect_list(F.struct("place", "count")))
    users = (
        lookup_join(counts, indexed_codes, ["activity_type_label"], "inner")
        .groupBy("user_id", "places")
        .agg(F.sum("count").alias("activities"), counts_by_index.alias("counts"))
        .where(F.col("activities") >= min_activities)
    )
    code_indices = F.sequence(F.lit(1), "places")
    mix = F.transform(
        code_indices,
        lambda index: null_to_zero(F.col("counts")[index]) / F.col("activities"),
    )
    return users.select("user_id", "activities", mix.alias("mix"))


def segment_users(mixes: DataFrame, num_segments: int) -> DataFrame:
    """Cluster the output of ``activity_mixes`` with k-means.

    Return each user's 1-based ``segment`` and squared ``distance`` to its centroid.
    """
    spark = mixes.sparkSession
    users = materialize(mixes).withColumn("features", array_to_vector("mix"))
    if users.select("mix").distinct().limit(2).count() < 2:
        return users.select(
            "user_id",
            "activities",
            F.lit(1).alias("segment"),
            F.lit(0.0).alias("distance"),
        )
    # With zero tolerance, fitting continues until the cluster assignments stop changing.
    estimators = [
        KMeans(k=num_segments, seed=seed, tol=0.0, maxIter=_MAX_ITERATIONS)
        for seed in range(_NUM_INITIALIZATIONS)
    ]
    best_model = min(
        map_concurrently(spark, lambda kmeans: kmeans.fit(users), estimators),
        key=lambda model: model.summary.trainingCost,
    )
    if best_model.summary.numIter >= _MAX_ITERATIONS:
        logger.warning(
            "k-means was stopped after %d passes, while users still changed segments",
            _MAX_ITERATIONS,
        )
    assignments = best_model.transform(users).select(
        "user_id", "activities", "mix", (F.col("prediction") + 1).alias("segment")
    )
    centroids = assignments.groupBy("segment").agg(
        vector_to_array(Summarizer.mean(array_to_vector("mix"))).alias("mean")
    )
    squared_diffs = F.zip_with("mix", "mean", lambda share, mean: (share - mean) ** 2)
    distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x).alias(
        "distance"
    )
    # The centroids are safe to broadcast: there is only one row per segment.
    return assignments.join(F.broadcast(centroids), "segment").select(
        "user_id", "activities", "segment", distance
    )
