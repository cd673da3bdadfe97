"""Tests for exact arithmetic, field validation and CSV splitting."""

import csv
import random
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, transform

from remitlens.functions.arithmetic import lift, rate_label, rate_pct, divide_and_round
from remitlens.functions.csv_lines import split_line, unquote
from remitlens.functions.fields import parse_field
from remitlens.plans.cleaning import clean_payments
from tests.builders import make_df, make_csv_line, collect_sorted, generate_strings

# Synthetic raw strings, most of them deliberately malformed, mapped to their expected parsed values.
PARSING_CASES = {
    "transaction_time": {
        "2022/09/01 00:08": datetime(2022, 9, 1, 0, 8),
        "2022/9/11 0:5": datetime(2022, 9, 11, 0, 5),
        "1000/1/1 0:0": datetime(1000, 1, 1),
        **dict.fromkeys(
            ["2022/02/30 00:00", "2022/09/01 24:00", "2022/09/01 00:08:09"]
        ),
        **dict.fromkeys(
            ["2022-09-01 00:08", "0999/1/1 0:0", "2022/09/01 00:08\n", "", None]
        ),
    },
    "amount_paid": {
        "0.005": Decimal("0.01"),
        "-0.005": Decimal("-0.01"),
        "0.004" + "9" * 60: Decimal("0.00"),
        "0" * 60 + "7": Decimal("7.00"),
        "999999999999999999.994": Decimal("999999999999999999.99"),
        **dict.fromkeys(
            ["999999999999999999.995", "1e3", "+1", " 1", "1.", ".5", "١", "NaN"]
        ),
    },
    "is_laundering": {
        "2": 2,
        "-128": -128,
        "007": 7,
        **dict.fromkeys(["128", "1.0", "true", "1 "]),
    },
    "from_bank": {
        **{text: text for text in ["001", "NA", " ", "\U0001f4b6" * 20]},
        **dict.fromkeys(["b" * 21, "b" * 20 + " ", ""]),
    },
}


@pytest.mark.parametrize("field", PARSING_CASES)
def test_parse_field_accepts_only_the_exact_format(spark, field):
    raw_df = make_df(
        spark, {"text": "string"}, [(text,) for text in PARSING_CASES[field]]
    )
    parsed = raw_df.select(
        "text", parse_field(field, col("text")).alias("value")
    ).toArrow()
    assert {row["text"]: row["value"] for row in parsed.to_pylist()} == PARSING_CASES[
        field
    ]


def test_quotients_are_rounded_once_from_their_exact_value(spark):
    rng = random.Random(1)
    pairs = [
        (rng.randint(-(10**19), 10**19), rng.randint(1, 10**12)) for _ in range(200)
    ]
    pairs += [(10_000, 20_001), (1, 2), (-1, 2), (1, -2), (10**12, 2 * 10**12 + 1)]
    schema = {"total": "decimal(20,2)", "count": "bigint"}
    df = make_df(
        spark, schema, [(Decimal(cents).scaleb(-2), count) for cents, count in pairs]
    )
    mean = divide_and_round(col("total").cast("decimal(30,2)"), col("count"), 2)
    for total, count, actual in df.select("*", mean).collect():
        exact = Fraction(total) / count
        cents = int(abs(exact) * 100 + Fraction(1, 2))
        assert actual * 100 == (cents if exact > 0 else -cents)


def test_lift_is_computed_from_rounded_rates(spark):
    cohort_rate = rate_pct(lit(6), lit(10_007))
    baseline_rate = rate_pct(lit(208), lit(989_993))
    zero_rate = rate_pct(lit(0), lit(5))
    metrics = [
        cohort_rate,
        baseline_rate,
        lift(cohort_rate, baseline_rate),
        rate_label(cohort_rate, 3),
        rate_label(zero_rate, 4),
    ]
    assert collect_sorted(
        spark.range(1).select(*metrics, lift(cohort_rate, zero_rate))
    ) == [
        (
            Decimal("0.0600"),
            Decimal("0.0210"),
            Decimal("2.86"),
            "0.060%",
            "0.0000%",
            None,
        )
    ]


def test_split_line_matches_strict_csv_reader(spark):
    def parse_strict_csv(text):
        try:
            fields = next(csv.reader([text], strict=True))
        except csv.Error:
            return None
        return fields if len(fields) == 3 else None

    texts = generate_strings('a,"', 7)
    texts += ['"' + 'x""' * 20_000 + '",\\,b']
    lines_df = make_df(spark, {"text": "string"}, [(text,) for text in texts])
    split_df = lines_df.select("text", transform(split_line(col("text"), 3), unquote))
    assert dict(split_df.collect()) == {text: parse_strict_csv(text) for text in texts}


def test_fields_map_by_position_and_strict_mode_reports_invalid_field(spark):
    raw_rows = [
        tuple(text.split(",")) for text in (make_csv_line(), make_csv_line(label="1.0"))
    ]
    raw_df = make_df(spark, {f"c{n}": "string" for n in range(11)}, raw_rows).toDF(
        *["same"] * 11
    )
    assert collect_sorted(
        clean_payments(raw_df), "is_valid", "from_bank", "is_laundering"
    ) == [
        (False, "01", None),
        (True, "01", 0),
    ]
    with pytest.raises(Exception, match="invalid payment field: is_laundering"):
        clean_payments(raw_df, strict=True).count()
    with pytest.raises(ValueError, match="found 1"):
        clean_payments(spark.range(1))
