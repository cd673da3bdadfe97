"""Unsupervised anomaly scoring of account-days against each account's baseline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    hour,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
)

from remitlens.functions.arithmetic import coalesce_zero
from remitlens.functions.times import payment_date
from remitlens.models import features
from remitlens.schema import ACCOUNT_DAY_KEY, PAYEE_KEY, PAYER_KEY
from remitlens.sources import scratch

_NIGHT_END_HOUR = 6


def score_account_day_anomalies(
    payments: DataFrame, prior_days: float = 1.0
) -> DataFrame:
    """Score each account-day by its deviation from the account's leave-one-out mean.

    To handle accounts with little history, the baseline is shrunk toward the population mean, which
    is weighted as `prior_days` days. Each feature's residual is scaled by its standard deviation
    over all account-days. `anomaly_score` is the root mean square of the scaled residuals, so about
    1 is typical, and `main_trait` is the feature that deviates most.
    """
    valid_payments = payments.dropna(subset=["transaction_time", *PAYER_KEY])
    feature_exprs = {
        "payments": log1p(count("*")),
        "payees": log1p(count_distinct(*PAYEE_KEY)),
        "largest_amount": coalesce_zero(F.max("relative_amount")),
        "night_payments": log1p(count_if(hour("transaction_time") < _NIGHT_END_HOUR)),
        "currency_changes": log1p(count_if(features.changes_currency())),
    }
    daily_features = scratch.save(
        features.with_relative_amount(
            valid_payments, features.typical_amounts(valid_payments)
        )
        .groupBy(payment_date(), *PAYER_KEY)
        .agg(
            count("*").alias("daily_transaction_count"),
            *(expr.alias(name) for name, expr in feature_exprs.items()),
        ),
        **{name: coalesce_zero(avg(name)) for name in feature_exprs},
    )

    # Each window partition has one row per date, regardless of the account's payment volume.
    account_window = Window.partitionBy(*PAYER_KEY)
    total_weight = count("*").over(account_window) - 1 + prior_days
    residual_exprs = {}
    for name, population_mean in daily_features.figures.items():
        other_days_sum = F.sum(name).over(account_window) - col(name)
        residual_exprs[name] = (
            col(name) - (other_days_sum + prior_days * population_mean) / total_weight
        )
    residuals = scratch.save(
        daily_features.rows.withColumns(residual_exprs),
        **{name: coalesce_zero(F.round(stddev_pop(name), 9)) for name in feature_exprs},
    )

    abs_z_scores = {
        name: coalesce_zero(F.abs(try_divide(name, lit(stddev))))
        for name, stddev in residuals.figures.items()
    }
    top_feature = greatest(
        *(
            struct(score.alias("size"), lit(name).alias("trait"))
            for name, score in abs_z_scores.items()
        )
    )
    return residuals.rows.select(
        *ACCOUNT_DAY_KEY,
        "daily_transaction_count",
        sqrt(
            sum(score**2 for score in abs_z_scores.values()) / len(abs_z_scores)
        ).alias("anomaly_score"),
        top_feature["trait"].alias("main_trait"),
    )
