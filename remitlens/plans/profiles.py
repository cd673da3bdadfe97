"""Post-load profiling of the fact table: volumes, labels, ID gaps and late-arriving data."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    bool_and,
    call_function,
    coalesce,
    col,
    collate,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    length,
    lit,
    sequence,
    shiftleft,
    struct,
    trim,
    when,
)

from remitlens.defaults import CUTOFF, SAMPLE_SIZE
from remitlens.functions.arithmetic import (
    bitmap_bit_mask,
    coalesce_zero,
    rate_pct,
    bitmap_word_index,
)
from remitlens.functions.times import minutes_between, payment_date, payment_period
from remitlens.operators.frames import constant_frame, union_all
from remitlens.operators.joins import materialize_lookup
from remitlens.operators.running import (
    running_max_exclusive,
    running_max,
    running_sum,
    with_running_aggregates,
)
from remitlens.plans.tallies import count_payments
from remitlens.schema import COLLATION, FIELDS, MAX_STRING_LENGTHS
from remitlens.sources.scratch import materialize


def load_profile(payments: DataFrame) -> DataFrame:
    """Return one row with the payment count, label sum, and earliest and latest timestamps."""
    return payments.agg(
        count("*").alias("transaction_count"),
        F.sum("is_laundering").alias("laundering_count"),
        F.min("transaction_time").alias("earliest_time"),
        F.max("transaction_time").alias("latest_time"),
    )


def compute_label_distribution(payments: DataFrame) -> DataFrame:
    """Count payments per label value, including null and values other than 0 and 1."""
    counts = payments.groupBy("is_laundering").agg(
        count("*").alias("transaction_count")
    )
    return counts.orderBy("is_laundering")


def period_profile(payments: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Count payments and laundering labels on each side of the cutoff."""
    timestamped = payments.filter(isnotnull("transaction_time"))
    return (
        timestamped.groupBy(payment_period(cutoff))
        .agg(*count_payments())
        .drop("label_count")
    )


def flag_sparse_days(payments: DataFrame, factor: int = 10) -> DataFrame:
    """Compute daily volumes and flag the sparse tail, whose first date is a good cutoff.

    A date is sparse if the peak daily count exceeds `factor` times its count. A sparse date is in
    the tail if all later dates are sparse too.
    """
    # These unpartitioned windows process only one row per date.
    peak_count = F.max("transaction_count").over(Window.partitionBy())
    reverse_date_window = Window.orderBy(desc("transaction_date"))
    return (
        payments.filter(isnotnull("transaction_time"))
        .groupBy(payment_date())
        .agg(*count_payments())
        .drop("label_count")
        .withColumn("is_sparse", col("transaction_count") * factor < peak_count)
        .withColumn("in_tail", bool_and("is_sparse").over(reverse_date_window))
    )


def profile_columns(payments: DataFrame) -> DataFrame:
    """Compute the null count and exact distinct count of each field.

    String fields also report empty and space-padded value counts and the maximum length.
    """
    value = col("value")
    frequencies = (
        payments.select(*(col(name).cast("string") for name in FIELDS))
        .unpivot([], list(FIELDS), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    conditions = {
        "null_count": value.isNull(),
        "empty_count": value == "",
        "padded_count": value.startswith(" ") | value.endswith(" "),
    }
    profile = (
        union_all(
            frequencies, constant_frame(payments.sparkSession, column_name=FIELDS)
        )
        .groupBy("column_name")
        .agg(
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            *(
                coalesce_zero(F.sum(when(condition, col("count")))).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )
    is_string = col("column_name").isin(*MAX_STRING_LENGTHS)
    string_metrics = ("empty_count", "padded_count", "max_length")
    return profile.select(
        "column_name",
        "null_count",
        "distinct_count",
        *(when(is_string, col(name)).alias(name) for name in string_metrics),
    )


def find_spelling_variants(payments: DataFrame) -> DataFrame:
    """Find strings that differ from their most common spelling only in case, accents or padding.

    Exact comparison treats these as distinct, so they show whether collation changes a result.
    """
    spellings = materialize(
        payments.unpivot([], list(MAX_STRING_LENGTHS), "column_name", "spelling")
        .dropna()
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("transaction_count"))
    )
    collated = spellings.withColumn("word", collate(trim("spelling"), COLLATION))
    most_common = F.min(struct((-col("transaction_count")).alias("rarity"), "spelling"))
    canonical_spellings = (
        collated.groupBy("column_name", "word")
        .agg(
            most_common["spelling"].alias("usual_spelling"),
            count("*").alias("spellings"),
        )
        .filter(col("spellings") > 1)
    )
    return (
        collated.join(materialize_lookup(canonical_spellings), ["column_name", "word"])
        .filter(col("spelling") != col("usual_spelling"))
        .select("column_name", "spelling", "usual_spelling", "transaction_count")
    )


def compute_sample_coverage(
    payments: DataFrame, max_id: int = SAMPLE_SIZE
) -> DataFrame:
    """Compute daily development sample coverage and in- and out-of-sample laundering rates.

    The sample is the first rows loaded, not a random sample, so it may not be representative.
    """
    in_sample = col("transaction_id") <= max_id
    label = col("is_laundering")

    def compute_laundering_rate(condition: Column) -> Column:
        return rate_pct(F.sum(when(condition, label)), count(when(condition, label)))

    return payments.groupBy(payment_date()).agg(
        count("*").alias("transaction_count"),
        count_if(in_sample).alias("sample_count"),
        rate_pct(count_if(in_sample), count("*")).alias("coverage_pct"),
        compute_laundering_rate(in_sample).alias("sample_rate_pct"),
        compute_laundering_rate(~in_sample).alias("other_rate_pct"),
    )


def find_id_gaps(payments: DataFrame) -> DataFrame:
    """Find gaps between stored transaction IDs, with the number of rows before each gap.

    IDs are packed into 64-bit bitmap words before the shuffle. A gap ends at each set bit that
    follows an unset bit, and starts at the previous set bit, which may be in an earlier word.
    """
    row_id = col("transaction_id")
    bits = col("bits")
    base_id = col("word") * 64
    bitmap_words = payments.groupBy(bitmap_word_index(row_id).alias("word")).agg(
        bit_or(bitmap_bit_mask(row_id)).alias("bits")
    )

    def get_max_id(bitmap: Column) -> Column:
        return when(bitmap != 0, base_id + (length(F.bin(bitmap)) - 1))

    running_stats = with_running_aggregates(
        materialize(bitmap_words),
        [],
        ["word"],
        id_before_word=running_max_exclusive(get_max_id(bits)),
        rows_so_far=running_sum(bit_count(bits)),
    )
    run_starts = bits.bitwiseAND(bitwise_not(shiftleft(bits, 1)))
    bit_positions = sequence(lit(0), length(F.bin(run_starts)) - 1)
    bit_position = col("place")
    upper_bits = bits.bitwiseAND(
        call_function("shiftleft", lit(-1).cast("bigint"), bit_position)
    )
    previous_id = coalesce(get_max_id(bits.bitwiseXOR(upper_bits)), "id_before_word")
    return (
        running_stats.withColumn("place", explode(bit_positions))
        .filter(bit_get(run_starts, bit_position) == 1)
        .select(
            previous_id.alias("previous_id"),
            (base_id + bit_position).alias("next_id"),
            (base_id + bit_position - previous_id - 1).alias("missing_count"),
            (col("rows_so_far") - bit_count(upper_bits)).alias("rows_before"),
        )
        .filter(col("missing_count") > 0)
    )


def summarise_late_payments(payments: DataFrame) -> DataFrame:
    """Summarise late-arriving payments per date, relative to the latest timestamp loaded so far."""
    timestamped = payments.select("transaction_id", "transaction_time").dropna()
    with_latest_time = with_running_aggregates(
        timestamped, [], ["transaction_id"], latest=running_max(col("transaction_time"))
    )
    delay = col("delay")
    return (
        with_latest_time.withColumn(
            "delay", minutes_between(col("transaction_time"), col("latest"))
        )
        .groupBy(payment_date())
        .agg(
            count("*").alias("transaction_count"),
            count_if(delay > 0).alias("late_count"),
            count_if(delay > 60).alias("over_hour_count"),
            count_if(delay > 24 * 60).alias("over_day_count"),
            F.max(delay).alias("max_delay_minutes"),
        )
    )
