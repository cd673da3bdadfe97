"""Currency aggregates and conversion. Different currencies are summed only after conversion."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collate, count, desc, isnotnull, lit, when

from remitlens.defaults import TILES
from remitlens.functions.arithmetic import coalesce_zero, percent, divide_and_round
from remitlens.functions.times import floor_time, payment_date
from remitlens.operators.frames import explode_variants, sum_columns
from remitlens.operators.joins import materialize_lookup
from remitlens.operators.running import as_of_join
from remitlens.operators.selection import RankingSpec, sum_by_band
from remitlens.plans import cohorts, tallies
from remitlens.plans.cohorts import CURRENCY
from remitlens.schema import AMOUNT_TYPE, COLLATION
from remitlens.sources.scratch import materialize


def currency_summary(payments: DataFrame, collated: bool = False) -> DataFrame:
    """Compute payment count, total, mean, maximum and share per currency, most used first.

    With `collated`, spellings that differ only in case or accents are grouped as one currency and
    reported under the spelling that sorts first.
    """
    totals = payments.groupBy("payment_currency").agg(
        count("*").alias("transaction_count"),
        count("amount_paid").alias("amount_count"),
        F.sum("amount_paid").alias("total_amount"),
        F.max("amount_paid").alias("maximum_amount"),
    )
    if collated:
        totals = totals.groupBy(collate("payment_currency", COLLATION)).agg(
            F.min("payment_currency").alias("payment_currency"),
            *sum_columns("transaction_count", "amount_count", "total_amount"),
            F.max("maximum_amount").alias("maximum_amount"),
        )
    total = col("total_amount").cast("decimal(30,2)")
    share = percent(col("transaction_count"), col("all_payments"), 2)
    return (
        totals.withColumn(
            "all_payments", F.sum("transaction_count").over(Window.partitionBy())
        )
        .select(
            "payment_currency",
            "transaction_count",
            total,
            divide_and_round(total, col("amount_count"), 2)
            .cast(AMOUNT_TYPE)
            .alias("average_amount"),
            "maximum_amount",
            share.cast("decimal(5,2)").alias("transaction_share_pct"),
        )
        .orderBy(desc("transaction_count"), "payment_currency")
    )


def with_base_amount(payments: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add `base_amount`, converted at the latest rate as of the payment time, or null if none.

    Rates are looked up once per currency and timestamp, then merged into intervals within each
    hour. This lookup scales with the time range, not the payment count, so payments can be joined
    to it without a shuffle.
    """
    time = col("transaction_time")
    lookup_columns = [*CURRENCY, "transaction_time"]
    hour = floor_time(time, 60).alias("_hour")
    valid_quotes = quotes.dropna().withColumnsRenamed(
        dict(zip(("currency", "quoted_at"), lookup_columns))
    )
    lookup_keys = materialize(payments.select(*lookup_columns).dropna().distinct())
    rate_intervals = (
        as_of_join(lookup_keys, valid_quotes, CURRENCY, "transaction_time", "quote_id")
        .groupBy(*CURRENCY, hour, "match.quote_id", "match.base_rate")
        .agg(F.min(time).alias("_first"), F.max(time).alias("_last"))
        .withColumnRenamed("payment_currency", "_currency")
    )
    join_conditions = [
        col("payment_currency") == col("_currency"),
        hour == col("_hour"),
        time.between(col("_first"), col("_last")),
    ]
    with_rates = payments.join(
        materialize_lookup(rate_intervals), join_conditions, "left"
    )
    base_amount = F.round(col("amount_paid") * col("base_rate"), 2)
    return with_rates.select(*payments.columns, base_amount.alias("base_amount"))


def summarise_converted_currencies(payments: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return each currency's base-currency total, payment count and converted payment count."""
    return (
        with_base_amount(payments, quotes)
        .groupBy("payment_currency")
        .agg(
            count("*").alias("transaction_count"),
            count("base_amount").alias("converted_count"),
            F.sum("base_amount").cast("decimal(38,2)").alias("total_base_amount"),
        )
    )


def compute_converted_large_risk(
    payments: DataFrame, quotes: DataFrame, tiles: int = TILES
) -> DataFrame:
    """Compute laundering rates of large, other and unconverted payments, ranked by base amount."""
    converted = with_base_amount(payments, quotes)
    by_base_amount = RankingSpec(["is_converted"], "base_amount", ["transaction_id"])
    classifier = cohorts.make_cohort_classifier(cohorts.LARGE, tiles)

    def classify_amount(rank: Column, size: Column) -> Column:
        return when(col("is_converted"), classifier(rank, size)).otherwise(
            "unconverted"
        )

    flagged = converted.withColumn("is_converted", isnotnull("base_amount"))
    cohort_counts = sum_by_band(
        flagged,
        by_base_amount,
        classify_amount,
        tallies.payment_count_exprs(),
        per=by_base_amount.group,
    )
    count_columns = ("transaction_count", "laundering_count")
    return cohort_counts.select(
        col("band").alias("amount_type"), *count_columns, tallies.rate_per_label()
    )


def compute_bank_net_flows(payments: DataFrame) -> DataFrame:
    """Compute daily interbank inflow, outflow, net and running net flow per bank and currency."""
    flow_columns = ("bank", "currency", "amount", "is_inflow")
    flows = explode_variants(
        dict(
            zip(
                flow_columns,
                ("to_bank", "receiving_currency", "amount_received", lit(True)),
            )
        ),
        dict(
            zip(
                flow_columns,
                ("from_bank", "payment_currency", "amount_paid", lit(False)),
            )
        ),
    )
    is_inflow = col("is_inflow")
    amount = col("amount")
    running_window = Window.partitionBy("bank", "currency").orderBy("transaction_date")
    daily_flows = (
        payments.filter(col("from_bank") != col("to_bank"))
        .select(payment_date(), flows)
        .dropna()
        .groupBy("bank", "currency", "transaction_date")
        .agg(
            coalesce_zero(F.sum(when(is_inflow, amount))).alias("inflow"),
            coalesce_zero(F.sum(when(~is_inflow, amount))).alias("outflow"),
        )
        .withColumn("net_flow", col("inflow") - col("outflow"))
        .withColumn("running_net_flow", F.sum("net_flow").over(running_window))
    )
    amount_columns = ("inflow", "outflow", "net_flow", "running_net_flow")
    return daily_flows.withColumns(
        {name: col(name).cast("decimal(32,2)") for name in amount_columns}
    )
