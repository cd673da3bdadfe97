"""Score payments by laundering probability, using a model trained on earlier payments."""

import logging
import warnings
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    hour,
    lit,
    log2,
    pmod,
    try_divide,
    when,
    width_bucket,
)

from remitlens.errors import ConvergenceWarning
from remitlens.functions.fields import has_binary_label, is_laundering, is_self_payment
from remitlens.functions.times import in_main_period, in_tail_period, payment_date
from remitlens.models import features
from remitlens.operators.frames import constant_frame, union_all
from remitlens.operators.joins import materialize_lookup
from remitlens.operators.running import running_sum, with_running_aggregates
from remitlens.schema import ACCOUNT_DAY_KEY
from remitlens.sources.scratch import materialize
from remitlens.sources.versions import publish_version, resolve_published_path

# Payments before this date are used for training; the rest are scored.
TRAINING_END = date(2022, 9, 8)

_FEATURE_COLUMNS = (
    "channel",
    "time_of_day",
    "size",
    "payer_activity",
    "route",
    "changes_currency",
)
_NUM_HASHED_FEATURES = 8192
_CHANNEL_BUCKETS = 256
# Account-days with fewer payments share one feature value, so the lookup can omit them.
_HIGH_ACTIVITY_THRESHOLD = 8

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LaunderingModel:
    """A logistic regression on bucketed features of a payment and its payer's daily activity."""

    typical_amounts: DataFrame
    classifier: PipelineModel

    @classmethod
    def train(
        cls, payments: DataFrame, model_dir: str, max_steps: int = 300
    ) -> "LaunderingModel":
        """Train on payments labelled 0 or 1 and save the model to `model_dir`.

        The features have low cardinality, so one pass aggregates any number of payments into a
        bounded table of weighted examples. The optimizer iterates over that table in a fixed order.
        Emits a ConvergenceWarning if it reaches `max_steps`.
        """
        typical_amounts = materialize(features.typical_amounts(payments))
        weighted_examples = (
            _with_features(payments, typical_amounts)
            .filter(has_binary_label())
            .groupBy(*_FEATURE_COLUMNS, col("is_laundering").cast("int").alias("label"))
            .agg(count("*").alias("weight"))
        )
        # One example per class with null features keeps the odds finite if a class is missing.
        prior = constant_frame(payments.sparkSession, label=[0, 1], weight=[1, 1])
        training_data = (
            materialize(union_all(weighted_examples, prior))
            .coalesce(1)
            .orderBy(*_FEATURE_COLUMNS, "label")
        )
        stages = [
            FeatureHasher(
                inputCols=list(_FEATURE_COLUMNS),
                outputCol="features",
                numFeatures=_NUM_HASHED_FEATURES,
            ),
            LogisticRegression(
                weightCol="weight", regParam=1e-3, maxIter=max_steps, tol=1e-5
            ),
        ]
        classifier = Pipeline(stages=stages).fit(training_data)
        if classifier.stages[-1].summary.totalIterations >= max_steps:
            warnings.warn(
                f"the regression stopped after {max_steps} steps", ConvergenceWarning
            )

        def write_model(path: str) -> None:
            typical_amounts.write.parquet(f"{path}/amounts")
            classifier.save(f"{path}/classifier")

        publish_version(payments.sparkSession, model_dir, write_model)
        return cls.load(payments.sparkSession, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LaunderingModel":
        """Load the latest published model from `model_dir`."""
        path = resolve_published_path(spark, model_dir)
        return cls(
            spark.read.parquet(f"{path}/amounts"),
            PipelineModel.load(f"{path}/classifier"),
        )

    def score(self, payments: DataFrame) -> DataFrame:
        """Add a `score` from 0 to 1. Pass complete days, as payer activity is counted per day."""
        scored = self.classifier.transform(
            _with_features(payments, self.typical_amounts)
        )
        return scored.select(
            *payments.columns, vector_to_array("probability")[1].alias("score")
        )


def train_and_score_payments(
    payments: DataFrame, model_dir: str, training_end: date = TRAINING_END
) -> tuple[DataFrame, float | None]:
    """Train and save a model, then return the scores and ROC AUC for the holdout period."""
    model = LaunderingModel.train(
        payments.filter(in_main_period(training_end)), model_dir
    )
    predictions = model.score(payments.filter(in_tail_period(training_end)))
    scored = materialize(predictions.select("transaction_id", "score", "is_laundering"))
    auc = area_under_roc(scored)
    _log.info("Area under the ROC curve from %s on: %s", training_end, auc)
    return scored.drop("is_laundering"), auc


def area_under_roc(scored: DataFrame) -> float | None:
    """Compute ROC AUC, counting ties as half. Return None unless both classes are present."""
    positives = col("hits")
    negatives = col("misses")
    counts_by_score = (
        scored.filter(has_binary_label())
        .groupBy("score")
        .agg(
            count_if(is_laundering()).alias("hits"),
            count_if(~is_laundering()).alias("misses"),
        )
    )
    cumulative_counts = with_running_aggregates(
        materialize(counts_by_score),
        [],
        ["score"],
        misses_so_far=running_sum(negatives),
    )
    u_statistic = F.sum(positives * (col("misses_so_far") - negatives / 2))
    return cumulative_counts.agg(
        try_divide(u_statistic, F.sum(positives).cast("double") * F.sum(negatives))
    ).first()[0]


def _with_features(payments: DataFrame, typical_amounts: DataFrame) -> DataFrame:
    """Add categorical features, with 3-hour time buckets and log-scale amount and activity buckets."""
    dated_payments = payments.withColumn("transaction_date", payment_date())
    high_activity_days = (
        dated_payments.groupBy(*ACCOUNT_DAY_KEY)
        .count()
        .filter(col("count") >= _HIGH_ACTIVITY_THRESHOLD)
    )
    feature_exprs = (
        pmod(F.hash(features.normalize_text("payment_format")), _CHANNEL_BUCKETS),
        floor(hour("transaction_time") / 3),
        width_bucket("relative_amount", lit(-3), lit(6), 9),
        width_bucket(log2("count"), lit(3), lit(9), 2),
        when(is_self_payment(), "self").when(
            col("from_bank") == col("to_bank"), "same bank"
        ),
        features.changes_currency(),
    )
    return (
        features.with_relative_amount(dated_payments, typical_amounts)
        .join(materialize_lookup(high_activity_days), list(ACCOUNT_DAY_KEY), "left")
        .withColumns(
            {
                name: expr.cast("string")
                for name, expr in zip(_FEATURE_COLUMNS, feature_exprs)
            }
        )
    )
