"""Visitor segmentation using k-means on click, scrolling, order and engagement features."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count_distinct,
    count_if,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from dinertrail.config import SCROLLING_LABEL, VISITOR_ID_COLUMN
from dinertrail.functions.aggregates import sum_engagement_seconds
from dinertrail.functions.clicks import is_click
from dinertrail.operators.reshape import constant_table
from dinertrail.session import run_concurrently

FEATURE_COLUMNS = ("click_count", "scroll_clicks", "orders", "engagement_sec")

# Training converges once no centroid moves by more than 0.02 standard deviations.
_CONVERGENCE_PARAMS = {"tol": 0.02, "maxIter": 100}

_MODEL_SCHEMA = (
    "segment int, centre array<double>, means array<double>, deviations array<double>"
)


def build_visitor_features(cleaned_events: DataFrame) -> DataFrame:
    """Aggregate events to one row per visitor with the columns in ``FEATURE_COLUMNS``."""
    return cleaned_events.groupBy(VISITOR_ID_COLUMN).agg(
        count_if(is_click()).alias("click_count"),
        count_if(col("css_path_labeled") == SCROLLING_LABEL).alias("scroll_clicks"),
        count_distinct("order_id").alias("orders"),
        sum_engagement_seconds(lit(True)).alias("engagement_sec"),
    )


def _scale_features(means: list[float], stddevs: list[float]) -> list[Column]:
    """Log-transform features so highly active visitors do not dominate, then standardize. Constant features become 0."""
    return [
        (log1p(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in zip(FEATURE_COLUMNS, means, stddevs)
    ]


def fit_segments(
    visitors: DataFrame, num_segments: int = 4, num_runs: int = 3, seed: int = 0
) -> DataFrame:
    """Fit k-means and return a DataFrame of centroids and scaling parameters, numbered from least to most active.

    Args:
        visitors: The materialized output of ``build_visitor_features``.
        num_runs: Number of random initializations to run concurrently. The model with the lowest training cost is used.
    """
    spark = visitors.sparkSession
    scaling_exprs = [
        array(*[agg_func(log1p(name)) for name in FEATURE_COLUMNS])
        for agg_func in (avg, stddev_pop)
    ]
    means, stddevs = visitors.agg(*scaling_exprs).first()
    points = visitors.select(array(*_scale_features(means, stddevs)).alias("features"))

    # If there are at most num_segments distinct points, use them directly as the centroids.
    centroids = [point for (point,) in points.distinct().take(num_segments + 1)]
    if len(centroids) > num_segments:
        vectors = points.withColumn("features", array_to_vector(col("features")))
        models = run_concurrently(
            spark,
            lambda i: KMeans(k=num_segments, seed=seed + i, **_CONVERGENCE_PARAMS).fit(
                vectors
            ),
            range(num_runs),
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        centroids = [centroid.tolist() for centroid in best_model.clusterCenters()]
    rows = [
        (segment, centroid, means, stddevs)
        for segment, centroid in enumerate(sorted(centroids, key=sum))
    ]
    return constant_table(spark, rows, _MODEL_SCHEMA)


def assign_segments(visitors: DataFrame, model: DataFrame) -> DataFrame:
    """Assign each visitor the ``segment`` with the nearest centroid. Visitors need not be in the training data."""
    distances = []
    for segment in model.collect():
        scaled_features = _scale_features(segment["means"], segment["deviations"])
        squared_distance = sum(
            (value - centroid_value) ** 2
            for value, centroid_value in zip(scaled_features, segment["centre"])
        )
        distances.append(
            struct(
                squared_distance.alias("distance"),
                lit(segment["segment"]).alias("segment"),
            )
        )
    nearest_segment = (
        array_min(array(*distances))["segment"] if distances else lit(None).cast("int")
    )
    return visitors.withColumn("segment", nearest_segment)
