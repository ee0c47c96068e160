"""Recommend car models a user has not requested yet, as alternatives when their choice is unavailable.

Users who request the same cars tend to want the same models. Preference weights are therefore
propagated from users to the cars they request, then back to all users of those cars, without a
user-to-user join. Every request counts. Models that receive no weight remain candidates and are
ranked after the others by popularity.

Propagation yields far more user-model pairs than there are requests, so profiles are shuffled as
arrays of model IDs and only exploded in the task that selects the user's top models. Users are
processed in batches, each of which shuffles data proportional to the history size and then frees it.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_repeat,
    arrays_zip,
    bool_or,
    ceil,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    inline,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from fleetledger.functions.outcomes import is_reserve_action
from fleetledger.functions.times import time_literal
from fleetledger.models.reporting import report_quality
from fleetledger.operators.ranking import top_n_per_group
from fleetledger.operators.timeline import Timeline, running_count
from fleetledger.plans.feeds import valid_requests
from fleetledger.sources.exports import REQUEST_LOG, read_table
from fleetledger.sources.tables import save_table
from fleetledger.sources.workspace import (
    materialize,
    eager_shuffle_cleanup,
    create_temp_folder,
    short_lived_steps,
)

# Weights are integers scaled to this total, so their sums do not depend on row order.
_PROFILE_WEIGHT = 1_000_000
_USER_MODEL_KEYS = ["user_name", "car_model"]
# Users or cars with more interactions than this are skewed keys and are pre-aggregated across tasks.
_BUSY_VISITS = 1_000
_WEIGHTS_PER_TASK = 1_000_000
# Target number of propagated weights per batch for each interaction, subject to the minimum below.
_TURN_WEIGHTS_PER_VISIT = 20
_LEAST_TURN_WEIGHTS = 10_000_000


class Recommender:
    """Recommend models from materialized ``requests`` counts per ``user_name``, ``car_key`` and ``car_model``."""

    def __init__(self, history: DataFrame) -> None:
        self._history = history
        user_models = _stored(
            history.groupBy(*_USER_MODEL_KEYS).agg(F.sum("requests").alias("weight"))
        )
        models = user_models.groupBy("car_model").agg((-F.count("*")).alias("rarity"))
        models = _stored(models.withColumn("all", lit(0)))
        # A model's ID is its popularity rank.
        ranked = Timeline.plan(models, ["all"], ["rarity", "car_model"]).scan(
            models, model=running_count()
        )
        self._models = _stored(ranked.select("car_model", col("model").cast("int")))
        self._users = _build_profiles(
            user_models.join(self._models, "car_model"), "user_name"
        )

    def suggest(self, count: int) -> DataFrame:
        """Return each user's top ``count`` unseen models, based on users who requested the same cars."""
        interactions = _stored(self._history.select("user_name", "car_key").distinct())
        propagated = _propagate_profiles(
            interactions,
            self._users,
            "user_name",
            "car_key",
            _find_skewed_keys(interactions, "car_key"),
        )
        car_profiles = _build_profiles(
            _sum_weights(
                _repartition_by_owner(
                    propagated,
                    "car_key",
                    _count_propagated_weights(interactions, self._users),
                ),
                "car_key",
            ),
            "car_key",
        )
        skewed_users = _find_skewed_keys(interactions, "user_name")
        num_weights = _count_propagated_weights(interactions, car_profiles)
        num_batches = (
            num_weights
            // max(_TURN_WEIGHTS_PER_VISIT * interactions.count(), _LEAST_TURN_WEIGHTS)
            + 1
        )
        batch_results = []
        for batch in range(num_batches):
            in_batch = pmod(xxhash64("user_name"), lit(num_batches)) == batch
            candidates = _propagate_profiles(
                interactions.where(in_batch),
                car_profiles,
                "car_key",
                "user_name",
                skewed_users,
            )
            candidates = candidates.union(self._popular(count).where(in_batch))
            batch_results.append(
                _stored(
                    _top_unseen_models(
                        _repartition_by_owner(
                            candidates, "user_name", num_weights // num_batches
                        ),
                        count,
                    )
                )
            )
        return self._named(reduce(DataFrame.union, batch_results), count)

    def suggest_popular(self, count: int) -> DataFrame:
        """Return the popularity baseline: each user's ``count`` unseen models with the most users."""
        return self._named(
            _top_unseen_models(self._popular(count).repartition("user_name"), count),
            count,
        )

    def _popular(self, count: int) -> DataFrame:
        """Return each user's most popular unseen models with weight 0, and seen models with a null weight."""
        # For a user with n seen models, the most popular unseen ones are within the top n + count.
        num_seen = size("models")
        unseen = F.slice(
            array_except(sequence(lit(1), num_seen + count), "models"), 1, count
        )
        weights = concat(
            array_repeat(lit(0), count), array_repeat(lit(None).cast("long"), num_seen)
        )
        return self._users.select(
            "user_name",
            concat(unseen, "models").alias("models"),
            weights.alias("weights"),
        )

    def _named(self, top_models: DataFrame, count: int) -> DataFrame:
        ranked = top_n_per_group(
            top_models.join(self._models, "model"),
            ["user_name"],
            [desc("score"), "car_model"],
            count,
        )
        return ranked.select("user_name", "rank", "car_model", "score")


def recommend_car_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = datetime(2024, 6, 10),
    count: int = 5,
) -> DataFrame:
    """Train on requests before ``cutoff``, save ``count`` recommendations per user and report holdout hits."""
    output = output or create_temp_folder(spark, "suggestions")
    with short_lived_steps():
        request_counts = _stored(
            valid_requests(read_table(spark, data_dir, REQUEST_LOG))
            .where(is_reserve_action())
            .dropna(subset=_USER_MODEL_KEYS)
            .select(
                "seq",
                *_USER_MODEL_KEYS,
                "car_key",
                (col("logged_at") >= time_literal(cutoff)).alias("held_out"),
            )
            .distinct()
            .groupBy(*_USER_MODEL_KEYS, "car_key", "held_out")
            .agg(F.count("*").alias("requests"))
        )
        recommender = Recommender(request_counts.where(~col("held_out")))
        with eager_shuffle_cleanup(spark):
            suggestions = save_table(
                recommender.suggest(count), f"{output}/suggestions"
            )

        is_learned = col("learned")
        baseline = _stored(recommender.suggest_popular(count))
        combined = suggestions.withColumn("learned", lit(True)).union(
            baseline.withColumn("learned", lit(False))
        )
        hits = combined.join(
            request_counts.where("held_out").select(*_USER_MODEL_KEYS).distinct(),
            _USER_MODEL_KEYS,
            "left_semi",
        )
        report_quality(
            hits.agg(
                count_if(is_learned).alias("hits"),
                count_if(~is_learned).alias("baseline_hits"),
            ),
            output,
        )
    return suggestions


def _stored(rows: DataFrame) -> DataFrame:
    with eager_shuffle_cleanup(rows.sparkSession):
        return materialize(rows)


def _build_profiles(model_weights: DataFrame, key_col: str) -> DataFrame:
    """Materialize one row per key, with its ``models`` and their ``weights`` normalized to a fixed total."""
    share = col("weight") / F.sum("weight").over(Window.partitionBy(key_col))
    return _stored(
        _pack_profiles(
            model_weights.select(
                key_col, "model", ceil(share * _PROFILE_WEIGHT).alias("weight")
            ),
            key_col,
        )
    )


def _pack_profiles(model_weights: DataFrame, key_col: str) -> DataFrame:
    entries = model_weights.groupBy(key_col).agg(
        sort_array(collect_list(struct("model", "weight"))).alias("entries")
    )
    return entries.select(
        key_col,
        col("entries.model").alias("models"),
        col("entries.weight").alias("weights"),
    )


def _sum_weights(profiles: DataFrame, key_col: str) -> DataFrame:
    """Sum ``weight`` per key and ``model``. Any null weight excludes that model for the key."""
    entries = profiles.select(
        key_col, inline(arrays_zip("models", "weights")).alias("model", "weight")
    )
    is_excluded = bool_or(col("weight").isNull()).alias("ruled_out")
    return (
        entries.groupBy(key_col, "model")
        .agg(F.sum("weight").alias("weight"), is_excluded)
        .where(~col("ruled_out"))
    )


def _find_skewed_keys(interactions: DataFrame, key_col: str) -> DataFrame:
    return _stored(
        interactions.groupBy(key_col)
        .count()
        .where(col("count") > _BUSY_VISITS)
        .select(key_col)
    )


def _count_propagated_weights(interactions: DataFrame, profiles: DataFrame) -> int:
    """Count the weights produced by joining ``profiles`` to ``interactions``."""
    source_col = profiles.columns[0]
    sizes = profiles.select(source_col, size("models").alias("size"))
    with eager_shuffle_cleanup(interactions.sparkSession):
        return interactions.join(sizes, source_col).agg(F.sum("size")).first()[0] or 0


def _propagate_profiles(
    interactions: DataFrame,
    profiles: DataFrame,
    source_col: str,
    target_col: str,
    skewed_keys: DataFrame,
) -> DataFrame:
    """Propagate each interaction's source profile to its target, pre-aggregating targets in ``skewed_keys``."""
    unskewed, skewed = (
        interactions.join(skewed_keys, target_col, how).join(profiles, source_col)
        for how in ("left_anti", "left_semi")
    )
    return unskewed.select(target_col, "models", "weights").union(
        _pack_profiles(_sum_weights(skewed, target_col), target_col)
    )


def _repartition_by_owner(
    profiles: DataFrame, key_col: str, num_weights: int
) -> DataFrame:
    """Repartition by ``key_col`` so that each task can aggregate its share of ``num_weights`` in memory."""
    parallelism = profiles.sparkSession.sparkContext.defaultParallelism
    return profiles.repartition(
        max(parallelism, num_weights // _WEIGHTS_PER_TASK), key_col
    )


def _top_unseen_models(candidates: DataFrame, count: int) -> DataFrame:
    """Return each user's ``count`` highest-scoring unseen models, including ties."""
    score = (col("weight") + 1 / (1 + col("model"))) / _PROFILE_WEIGHT
    scored = _sum_weights(candidates, "user_name").select(
        "user_name", "model", score.alias("score")
    )
    rank = F.rank().over(Window.partitionBy("user_name").orderBy(desc("score")))
    return scored.withColumn("place", rank).where(col("place") <= count).drop("place")
