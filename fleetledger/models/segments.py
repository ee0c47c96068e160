"""Segment users with k-means on request volume, distinct cars, rejection rate and weekend share."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log1p,
    stddev_pop,
)

from fleetledger.functions.outcomes import is_rejected, is_request
from fleetledger.functions.times import is_weekend
from fleetledger.plans.stages import reservation_decisions
from fleetledger.session import run_concurrently
from fleetledger.sources.tables import load_table, save_table
from fleetledger.sources.workspace import cached, materialize, create_temp_folder

# Round to keep the model deterministic: the low bits of floating-point sums depend on task order.
_DIGITS = 8
_USERS_PER_PARTITION = 5_000_000
# A poor initialization can waste a centroid on a few outliers, so keep the best of several runs.
_NUM_RESTARTS = 3


def build_user_features(decisions: DataFrame) -> DataFrame:
    """Compute decided requests, distinct cars, and rejected and weekend shares for each non-null user."""
    request_count = count("*")
    return (
        decisions.where(is_request("cause") & col("user_name").isNotNull())
        .groupBy("user_name")
        .agg(
            request_count.alias("requests"),
            count_distinct("car_key").alias("cars"),
            (count_if(is_rejected()) / request_count).alias("rejected_share"),
            (count_if(is_weekend("logged_at")) / request_count).alias("weekend_share"),
        )
    )


@dataclass(frozen=True)
class Segmentation:
    """K-means centroids over standardized features, with the means and standard deviations used for scaling."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, features: DataFrame, segments: int) -> Segmentation:
        """Fit k-means on the materialized output of :func:`build_user_features`."""
        num_users, means, stddevs = features.agg(
            count("*"), _aggregate_features(avg), _aggregate_features(stddev_pop)
        ).first()
        if not any(stddevs):
            return cls(means, stddevs, [[0.0] * len(means)])
        # Many users share a feature vector, so deduplicate the vectors and weight them by count. Fixed
        # partitioning and sort order make the seeded initialization reproducible.
        num_partitions = num_users // _USERS_PER_PARTITION + 2
        points = features.groupBy(
            array(*_standardize_features(means, stddevs)).alias("point")
        ).count()
        sorted_points = points.repartition(
            num_partitions, "point"
        ).sortWithinPartitions("point")
        with cached(
            sorted_points.select(array_to_vector("point").alias("features"), "count")
        ) as weighted_points:
            kmeans = KMeans(k=segments, weightCol="count", maxIter=50, tol=1e-2)
            param_maps = [{kmeans.seed: seed} for seed in range(_NUM_RESTARTS)]
            models = run_concurrently(
                features.sparkSession,
                lambda params: kmeans.fit(weighted_points, params),
                param_maps,
            )
        best_model = min(
            models,
            key=lambda model: round(model.summary.trainingCost / num_users, _DIGITS),
        )
        return cls(
            means,
            stddevs,
            sorted(
                centroid.round(_DIGITS).tolist()
                for centroid in best_model.clusterCenters()
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Segmentation:
        """Load the segmentation most recently saved at ``path``."""
        return cls(**load_table(spark, path).first().asDict())

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scaling parameters and centroids as a single-row table."""
        fields = [lit(value).alias(name) for name, value in vars(self).items()]
        save_table(spark.range(1, numPartitions=1).select(*fields), path)

    def assign(self, features: DataFrame) -> DataFrame:
        """Add a ``segment`` column with the index of the nearest centroid."""
        point = _standardize_features(self.means, self.deviations)
        distances = array(
            *(
                sum((x - c) ** 2 for x, c in zip(point, centroid))
                for centroid in self.centres
            )
        )
        nearest = array_position("distances", array_min("distances")) - 1
        return features.withColumn("distances", distances).select(
            *features.columns, nearest.cast("int").alias("segment")
        )


def user_segments(
    spark: SparkSession, data_dir: str, output: str | None = None, segments: int = 5
) -> DataFrame:
    """Cluster users, save the fitted model, and return each user's features and segment."""
    features = materialize(build_user_features(reservation_decisions(spark, data_dir)))
    segmentation = Segmentation.fit(features, segments)
    segmentation.save(spark, output or create_temp_folder(spark, "segments"))
    return segmentation.assign(features)


def _feature_columns() -> list[Column]:
    return [
        log1p("requests"),
        log1p("cars"),
        col("rejected_share"),
        col("weekend_share"),
    ]


def _aggregate_features(agg_func: Callable[[Column], Column]) -> Column:
    return array(
        *(
            F.round(coalesce(agg_func(feature), lit(0.0)), _DIGITS)
            for feature in _feature_columns()
        )
    )


def _standardize_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(_feature_columns(), means, stddevs)
    ]
