"""Segment payer accounts by activity, as an alternative to the fixed top-1% threshold."""

import warnings
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    col,
    count,
    count_distinct,
    explode,
    get,
    lit,
    log1p,
    var_pop,
)

from remitlens.errors import ConvergenceWarning
from remitlens.functions.times import payment_date
from remitlens.schema import PAYEE_KEY, PAYER_KEY
from remitlens.sources import scratch

FEATURE_COLUMNS = ("transaction_count", "active_days", "payee_count")


def segment_accounts(
    payments: DataFrame,
    num_segments: int = 6,
    starts: int = 8,
    max_iterations: int = 300,
) -> DataFrame:
    """Cluster payers on three log-transformed activity features; segment 0 is the least active.

    K-means can converge to a poor local optimum, so the best of `starts` runs is used. Emits a
    ConvergenceWarning if that run reaches `max_iterations`.
    """
    log_features = [log1p(name) for name in FEATURE_COLUMNS]
    accounts = scratch.save(
        _aggregate_payer_activity(payments),
        spread=count("*") * sum(map(var_pop, log_features)),
    )
    if not accounts.figures["spread"]:
        return accounts.rows.withColumn("segment", lit(0))

    feature_vector = array_to_vector(array(*log_features))
    training_data = _build_weighted_points(accounts).withColumn(
        "features", feature_vector
    )
    params = {
        "k": num_segments,
        "weightCol": "weight",
        "maxIter": max_iterations,
        "tol": 1e-4,
    }
    with ThreadPoolExecutor(starts) as pool:
        models = pool.map(
            lambda seed: KMeans(seed=seed, **params).fit(training_data), range(starts)
        )
        model = min(models, key=_get_training_cost)
    if model.summary.numIter >= max_iterations:
        warnings.warn(
            f"k-means stopped after {max_iterations} iterations", ConvergenceWarning
        )

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = [sorted(centroids).index(centroid) for centroid in centroids]
    predictions = model.transform(accounts.rows.withColumn("features", feature_vector))
    return predictions.select(
        *PAYER_KEY,
        *FEATURE_COLUMNS,
        get(lit(segment_ids), "prediction").alias("segment"),
    )


def _aggregate_payer_activity(payments: DataFrame) -> DataFrame:
    return (
        payments.dropna(subset=PAYER_KEY)
        .groupBy(*PAYER_KEY)
        .agg(
            count("*").alias("transaction_count"),
            count_distinct(payment_date()).alias("active_days"),
            count_distinct(*PAYEE_KEY).alias("payee_count"),
        )
    )


def _build_weighted_points(accounts: scratch.Saved) -> DataFrame:
    """Collapse duplicate feature vectors into an equivalent, much smaller set weighted by count.

    Spark ignores weights when initializing centroids, so a frequent feature vector is split into
    several rows of at most the mean weight.
    """
    feature_counts = scratch.save(accounts.rows.groupBy(*FEATURE_COLUMNS).count())
    num_splits = ceil(col("count") / (accounts.row_count / feature_counts.row_count))
    weights = array_repeat(col("count") / num_splits, num_splits.cast("int"))
    return feature_counts.rows.withColumn("weight", explode(weights))


def _get_training_cost(model: KMeansModel) -> float:
    return model.summary.trainingCost
