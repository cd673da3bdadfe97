"""Secret scanning tests. All credentials are fake: placeholders or seeded random values."""

import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from remitlens.llm import forest, secret_scan
from remitlens.llm.secret_candidates import find_candidates
from tests.llm.corpus import (
    make_df,
    make_edge_case_rows,
    generate_prose,
    records,
    with_conflicting_columns,
)


def planted(n):
    """Return a document row and its single injected candidate, a secret when `n` is even."""
    rng = random.Random(n)
    hex_token = "".join(rng.choices("0123456789abcdef", k=40))
    alnum_token = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
    )
    identifier = "_".join(generate_prose(n, 6).lower().strip(".").split())
    secrets = [
        ('token = "', hex_token, ".env"),
        ("Bearer ", alnum_token, "app.py"),
        ("key: ", alnum_token, "app.py"),
    ]
    non_secrets = [
        ('sha = "', hex_token, ".env"),
        ("key: ", identifier, "app.py"),
        ("key: ", alnum_token, "tests/fixture.py"),
        ('token = "', "x" * len(alnum_token), ".env"),
    ]
    prefix, value, path = rng.choice(non_secrets if n % 2 else secrets)
    suffix = '"' * prefix.endswith('"')
    return (
        n,
        f"😀 {generate_prose(n, 20)} {prefix}{value}{suffix} {generate_prose(-n, 9)}",
        "en",
        path,
    ), value


@pytest.fixture(scope="module")
def findings(spark):
    docs_df = make_df(spark, [planted(n)[0] for n in range(900)])
    return secret_scan.list_candidates(docs_df, "source").withColumn(
        "is_secret", col("doc_id") % 2 == 0
    )


@pytest.fixture(scope="module")
def model(findings):
    return secret_scan.train(findings, max_findings=700, trees=20, depth=7)


def test_redacts_held_out_secrets_and_ignores_non_secrets(spark, model):
    rows, values = zip(*map(planted, range(1000, 1300)))
    num_correct = 0
    for row in records(secret_scan.scan_secrets(make_df(spark, rows), model, "source")):
        text = rows[row["doc_id"] - 1000][1]
        value = values[row["doc_id"] - 1000]
        num_correct += bool(row["findings"]) == (row["doc_id"] % 2 == 0)
        for finding in row["findings"]:
            assert text[finding["start"] : finding["stop"]] == value
            assert row["redacted_text"] == text.replace(value, secret_scan.REDACTION)
    assert num_correct >= 0.98 * len(rows)


def test_ignores_edge_case_rows_and_detects_secret_at_end_of_long_text(spark, model):
    rows = [
        *make_edge_case_rows(),
        (1, generate_prose(1, 40_000) + planted(2000)[0][1], "en", planted(2000)[0][3]),
    ]
    actual = records(
        secret_scan.scan_secrets(
            with_conflicting_columns(make_df(spark, rows)), model, "source"
        )
    )
    assert Counter(row["doc_id"] for row in actual) == Counter(row[0] for row in rows)
    assert [
        row["doc_id"] for row in actual if row["findings"] or row["redacted_text"]
    ] == [1]


def test_empty_table_has_no_findings(spark, model):
    assert records(secret_scan.scan_secrets(make_df(spark, []), model)) == []


def test_candidate_kinds_do_not_overlap():
    key_body = "QUJD" * 16 + "\n" + "REVG" * 4
    text = f"-----BEGIN RSA PRIVATE KEY-----\n{key_body}\n-----END "
    text += f"db://me:pa55@host pw='hunter2!x' {'a1' * 12}"
    assert [
        (candidate.kind, candidate.value) for candidate in find_candidates(text)
    ] == [
        ("private_key", key_body),
        ("url_password", "pa55"),
        ("assignment", "hunter2!x"),
        ("long_token", "a1" * 12),
    ]


def test_forest_learns_feature_interaction(spark):
    features = np.random.default_rng(0).random((1500, 2))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    train_df = spark.createDataFrame(
        pa.table({"features": list(features[:1000]), "label": labels[:1000]})
    )
    probabilities = forest.fit_forest(train_df, trees=5, depth=4, seed=0).probability(
        features[1000:]
    )
    assert ((probabilities > 0.5) == labels[1000:]).mean() > 0.95


def test_training_requires_both_classes(findings):
    with pytest.raises(ValueError):
        secret_scan.train(findings.filter("is_secret"))
