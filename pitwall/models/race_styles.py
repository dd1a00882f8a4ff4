"""Cluster races by attrition, pit activity and disruption."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.analytics.pace import SLOW_LAP_PERCENT, get_laps_with_medians
from pitwall.concurrency import run_for_each
from pitwall.entities import deduplicate_entries
from pitwall.operators.rows import min_per_key
from pitwall.scratch import materialize
from pitwall.specs import LAP_KEY

FEATURE_COLUMNS = ("abandon_rate", "stops_per_entrant", "slow_lap_share")

_MIN_STDDEV = 1e-12


def race_traits(
    results: DataFrame, pit_stops: DataFrame, lap_times: DataFrame
) -> DataFrame:
    """Compute the three clustering features for each race that has entrants and timed laps."""
    entry_counts = (
        deduplicate_entries(results, "position")
        .groupBy("race_id")
        .agg(
            F.count("*").alias("entrants"),
            F.count_if(F.isnull("position")).alias("abandoned"),
        )
    )
    stop_counts = (
        min_per_key(pit_stops, LAP_KEY)
        .groupBy("race_id")
        .agg(F.count("*").alias("stops"))
    )
    is_slow = 100 * F.col("milliseconds").cast("long") > SLOW_LAP_PERCENT * F.col(
        "race_median_ms"
    )
    slow_lap_shares = (
        get_laps_with_medians(lap_times)
        .groupBy("race_id")
        .agg((F.count_if(is_slow) / F.count("*")).alias("slow_lap_share"))
    )
    return (
        entry_counts.join(slow_lap_shares, "race_id")
        .join(stop_counts, "race_id", "left")
        .select(
            "race_id",
            (F.col("abandoned") / F.col("entrants")).alias("abandon_rate"),
            (F.zeroifnull("stops") / F.col("entrants")).alias("stops_per_entrant"),
            "slow_lap_share",
        )
    )


def cluster_races(
    features: DataFrame, num_clusters: int = 5, num_runs: int = 4
) -> DataFrame:
    """Assign each race a ``cluster`` using k-means on the standardized features.

    K-means can converge to a poor local optimum, so the lowest-cost of ``num_runs`` fits is used.
    """
    features = materialize(features, "traits")
    moments = features.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURE_COLUMNS)
    ).first()
    standardized = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, moments, strict=True)
        if stddev and stddev > _MIN_STDDEV
    ]
    if not standardized:
        return features.withColumn("cluster", F.lit(0))
    vectors = features.withColumn("features", array_to_vector(F.array(*standardized)))

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.005).fit(vectors)

    models = run_for_each(features.sparkSession, range(num_runs), fit).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.setPredictionCol("cluster").transform(vectors).drop("features")
