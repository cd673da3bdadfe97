"""Small input tables that cover edge cases and data skew.

The rows are synthetic, and many are deliberately malformed. The data is skewed towards one payer,
one currency, one amount and one group of duplicate payments.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa

from remitlens.schema import FIELDS
from remitlens.sources.datasets import TABLE_SCHEMAS
from tests.builders import CSV_HEADER, make_arrow_table, at

_EDGE_CASE_ACCOUNTS = [
    "",
    "a1",
    "Á1",
    "A1 ",
    "NA",
    "null",
    "80E10",
    "Ａ",
    "\U0001f4b6" * 40,
    "x" * 41,
]
_EDGE_CASE_CURRENCIES = ["mark", "Márk", "Mark ", "", "Solo"]
_EDGE_CASE_FORMATS = [
    'say "hi"',
    '"',
    "a,b",
    "back\\",
    "two\nlines",
    "cr\r\nlf\r",
    " pad ",
    "#",
    "y" * 30 + " ",
]
_EDGE_CASE_AMOUNTS = [
    "0",
    "-5.25",
    "-0.01",
    "999999999999999999.99",
    "999999999999999999.98",
]
_EDGE_CASE_TIMESTAMPS = [
    at(11, 0, 0),
    at(11, 0, 30),
    at(11, 0, 0) - timedelta(microseconds=1),
    at(3) + timedelta(seconds=59.5),
    datetime(1969, 12, 31, 23, 50),
    datetime(1000, 1, 1, 3, 0),
]
_INVALID_RAW_VALUES = {
    "transaction_time": [
        "2022/02/30 00:00",
        "2022/09/01 24:00",
        "2022/09/01 00:08:09",
        "0999/1/1 0:0",
    ],
    "amount_paid": [
        "1e3",
        "+1",
        " 1",
        "1.",
        ".5",
        "١",
        "999999999999999999.995",
        "9" * 50,
        "1\t",
    ],
    "amount_received": ["NaN", "1,250.00"],
    "is_laundering": ["1.0", "128", "-129", "yes", "+1"],
    "from_bank": ["b" * 21],
    "payment_format": ["z" * 4000],
}
_EDGE_CASE_RAW_VALUES = {
    "transaction_time": ["2022/9/2 0:5", "2024/2/29 23:59", "2022/09/11 00:30"],
    "amount_paid": [
        "0.004999",
        "0.005",
        "-0.005",
        "-0",
        "007.10",
        "0.000000009",
        "2.00499999999999",
    ],
    "is_laundering": ["-0", "0000001", "127", "-128"],
}


def build() -> dict[str, pa.Table]:
    rng = random.Random(7)
    payments = _generate_payments(rng)
    tables = {
        "bank_transactions": payments,
        "raw_payments": [
            {"row_id": 3 * n - 9, **_generate_raw_payment(rng, payments)}
            for n in range(400)
        ],
        "payment_lines": _generate_lines(rng, payments),
        "transaction_changes": _generate_changes(rng, payments),
        "account_inquiries": _generate_inquiries(rng, payments),
        "exchange_rates": _generate_quotes(rng),
    }
    return {
        name: make_arrow_table(TABLE_SCHEMAS[name], rng.sample(rows, len(rows)))
        for name, rows in tables.items()
    }


def _maybe_edge_case(rng: random.Random, default, edge_cases: list):
    return rng.choice([*edge_cases, None]) if rng.random() < 0.08 else default


def _generate_timestamp(rng: random.Random) -> datetime | None:
    day = rng.choice([1, 1, 1, 1, 2, 2, 2, 3, 5, 8, 10, 11, 12])
    return _maybe_edge_case(
        rng,
        at(day, rng.choice([0, 1, 12, 23]), rng.choice([0, 30, 59])),
        _EDGE_CASE_TIMESTAMPS,
    )


def _fields(rng: random.Random) -> dict:
    def generate_account(hot_key_rate: float) -> tuple:
        account_number = 1 if rng.random() < hot_key_rate else rng.randrange(260)
        bank = _maybe_edge_case(rng, f"0{account_number % 3}", ["1", "b" * 20])
        return bank, _maybe_edge_case(rng, f"A{account_number}", _EDGE_CASE_ACCOUNTS)

    def generate_amount_and_currency() -> tuple:
        default_amount = rng.choice(
            ["500", "475.50", f"{rng.randrange(50000) / 100:.2f}"]
        )
        amount = _maybe_edge_case(rng, default_amount, _EDGE_CASE_AMOUNTS)
        currency = _maybe_edge_case(
            rng, rng.choice(["Mark", "Mark", "Peso"]), _EDGE_CASE_CURRENCIES
        )
        return amount and Decimal(amount), currency

    payment_format = _maybe_edge_case(
        rng, rng.choice(["Giro", "Card"]), _EDGE_CASE_FORMATS
    )
    label = _maybe_edge_case(rng, int(rng.random() < 0.12), [2, -1])
    values = (
        _generate_timestamp(rng),
        *generate_account(0.3),
        *generate_account(0.1),
        *generate_amount_and_currency(),
        *generate_amount_and_currency(),
        payment_format,
        label,
    )
    return dict(zip(FIELDS, values))


def _generate_payments(rng: random.Random) -> list[dict]:
    rows = [_fields(rng) for _ in range(1200)] + [dict.fromkeys(FIELDS)] * 2
    complete_row = next(row for row in rows if None not in row.values())
    rows += rows[100:130] + rows[100:104] + [complete_row] * 400
    ids = [n - 5 if n < 900 else 999_000 + n + n // 50 for n in range(len(rows))]
    return [
        {"transaction_id": transaction_id, **row}
        for transaction_id, row in zip(ids, rows)
    ]


def _generate_raw_payment(
    rng: random.Random, payments: list[dict], invalid_rate: float = 0.3
) -> dict:
    source = rng.choice(payments)
    raw_fields = {
        name: None if source[name] is None else str(source[name]) for name in FIELDS
    }
    if source["transaction_time"]:
        raw_fields["transaction_time"] = source["transaction_time"].strftime(
            "%Y/%m/%d %H:%M"
        )
    for choices, rate in (
        (_EDGE_CASE_RAW_VALUES, 0.3),
        (_INVALID_RAW_VALUES, invalid_rate),
    ):
        while rng.random() < rate:
            name = rng.choice(list(choices))
            raw_fields[name] = rng.choice(choices[name])
    return raw_fields


def _generate_lines(rng: random.Random, payments: list[dict]) -> list[tuple]:
    def format_csv_field(text: str | None) -> str:
        text = (text or "").replace("\n", " ")
        is_quoted = text.startswith('"') or "," in text or rng.random() < 0.05
        return '"' + text.replace('"', '""') + '"' if is_quoted else text

    def generate_csv_lines(count: int) -> list[str]:
        return [
            ",".join(
                map(
                    format_csv_field, _generate_raw_payment(rng, payments, 0.1).values()
                )
            )
            for _ in range(count)
        ]

    first, second = generate_csv_lines(2)
    malformed_lines = [
        first + ",",
        first[:30],
        '"' + first,
        '"a"b' + first,
        first + "\r",
        CSV_HEADER,
        "# note",
        "\t",
    ]
    files = {
        "A b+c%20.csv": [
            "﻿" + CSV_HEADER,
            *malformed_lines,
            "",
            "  ",
            None,
            *generate_csv_lines(250),
        ],
        "_hidden.csv": [CSV_HEADER, first, second],
        "again.csv": [first, None, first, second],
        "swapped.csv": [CSV_HEADER, second, first],
        "header only.csv": [CSV_HEADER],
        "é.csv": [None, "  "],
    }
    lines = [
        (name, n, text)
        for name, texts in files.items()
        for n, text in enumerate(texts, 1)
    ]
    return [*lines, ("gaps.csv", 3, first), ("gaps.csv", 9, second)]


def _generate_changes(rng: random.Random, payments: list[dict]) -> list[dict]:
    ids = (
        [row["transaction_id"] for row in rng.sample(payments, 120)]
        + [7] * 60
        + [2**40, -99]
    )
    changes = []
    for change_id in range(300):
        is_deleted = rng.random() < 0.3
        metadata = {
            "change_id": change_id,
            "transaction_id": rng.choice(ids),
            "is_deleted": is_deleted,
        }
        fields = {} if is_deleted else _fields(rng)
        changes.append({**metadata, "changed_at": at(rng.randint(20, 22)), **fields})
    return changes + changes[:30]


def _generate_inquiries(rng: random.Random, payments: list[dict]) -> list[tuple]:
    sampled_payments = enumerate(rng.choices(payments, k=150))
    inquiries = [
        (
            n,
            row["from_bank"],
            row["from_account"],
            _generate_timestamp(rng),
            _generate_timestamp(rng),
        )
        for n, row in sampled_payments
    ]
    return [*inquiries, (-1, "01", "A1", None, None), (-2, "no", "one", None, None)]


def _generate_quotes(rng: random.Random) -> list[tuple]:
    def generate_quote(quote_id: int) -> tuple:
        currency = _maybe_edge_case(rng, rng.choice(["Mark", "Peso"]), [""])
        return (
            quote_id,
            currency,
            _generate_timestamp(rng),
            _maybe_edge_case(rng, Decimal(rng.randrange(999)) / 200, []),
        )

    return [generate_quote(quote_id) for quote_id in range(90)]
