"""Exact decimal arithmetic for counts, rates and money."""

from collections.abc import Collection
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    isnull,
    lit,
    pmod,
    shiftright,
    try_divide,
    try_mod,
    xxhash64,
)

RATE_TYPE = "decimal(12,4)"
LIFT_TYPE = "decimal(12,2)"


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, discarding the remainder, without converting to double."""
    return call_function("div", dividend, lit(divisor))


def ceil_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide a non-negative integer by a positive integer, rounding up."""
    return integer_divide(dividend + divisor - 1, divisor)


def divide_and_round(dividend: Column, divisor: Column, scale: int) -> Column:
    """Divide and round once to `scale` decimal places (at most five), with ties away from zero.

    Returns null for a zero divisor. Spark's decimal quotient is already rounded, and double
    rounding can be off by one in the last digit. To avoid this, the dividend is first truncated
    so that the quotient is exact at one extra decimal place.
    """
    step = divisor * lit(Decimal(1).scaleb(-scale - 1))
    return F.round(try_divide(dividend - try_mod(dividend, step), divisor), scale)


def percent(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return 100 * numerator / denominator, rounded once."""
    return divide_and_round(numerator.cast("decimal(20,0)") * 100, denominator, scale)


def rate_pct(positive_count: Column, total_count: Column) -> Column:
    """Return a label rate in report format: a percentage with four decimal places."""
    return percent(positive_count, total_count, 4).cast(RATE_TYPE)


def lift(top_rate: Column, baseline_rate: Column) -> Column:
    """Return the ratio of two reported rates, using rounded values so readers can verify it."""
    return divide_and_round(top_rate, baseline_rate, 2).cast(LIFT_TYPE)


def rate_label(rate: Column, scale: int) -> Column:
    """Format a rate as a string, such as '0.0971%'."""
    return concat(rate.cast(f"decimal(16,{scale})").cast("string"), lit("%"))


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def checksum(columns: Collection[str], weight: Column) -> Column:
    """Compute a checksum that depends only on the total `weight` per combination of `columns`."""
    # xxhash64 skips nulls, so include null flags to capture their positions.
    row_hash = xxhash64(*columns, *map(isnull, columns))
    return coalesce_zero(F.sum(row_hash * weight.cast("decimal(15,0)")))


def bitmap_word_index(position: Column) -> Column:
    """Return the index of the 64-bit bitmap word that contains a bit position."""
    return shiftright(position, 6)


def bitmap_bit_mask(position: Column) -> Column:
    """Return the single-bit mask for a bit position within its 64-bit word."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(position, 64).cast("int")
    )
