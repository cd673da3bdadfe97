import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from remitlens.llm import quality, robust, text_statistics
from tests.llm.corpus import (
    make_df,
    make_edge_case_rows,
    generate_prose,
    records,
    with_conflicting_columns,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def make_tabular_text(seed):
    return " | ".join(generate_prose(seed).split())


def test_counts_match_brute_force(spark):
    rng = random.Random(4)
    fragments = ["a", "a", "b", "#é", " ", " ", " ", "\n", "\r\n", "\t"]
    rows = [
        (n, " ".join(rng.choices(fragments, k=n))) for n in range(120)
    ] + make_edge_case_rows()
    actual = records(
        quality.assess_quality(with_conflicting_columns(make_df(spark, rows)))
    )
    assert Counter(
        (row["doc_id"], *(row[name] for name in METRIC_COLUMNS)) for row in actual
    ) == Counter((row[0], *reference_metrics(row[1])) for row in rows)
    assert all(
        row["kept"] is False if row["base_failed"] else row["kept"] is not None
        for row in actual
    )


def test_counts_million_word_text_in_linear_time(spark):
    text_col = expr("concat(array_join(sequence(id, 999999), ' '), ' 0 1 2 3 4 5')")
    counts = (
        spark.range(1).select(text_statistics.compute_text_counts(text_col)).first()
    )
    assert (counts.n_words, counts.n_repeat_words) == (1_000_006, 12)


def test_quality_filter_uses_per_source_baseline(spark):
    # Deliberately corrupted synthetic prose.
    corrupted_texts = [
        make_tabular_text(1),
        "$$$ ".join(generate_prose(2).split()),
        generate_prose(3).upper().replace(" ", "!! "),
        " ".join(f"{word} {word}" for word in generate_prose(4).split()),
    ]
    clean_rows = [(n, generate_prose(n, 15 + 5 * n)) for n in range(100)]
    clean_rows += [(100 + n, make_tabular_text(n), "en", "tables") for n in range(60)]
    clean_rows += [
        (200, generate_prose(200), "en", "tiny"),
        (201, generate_prose(201, 80, "de"), "de", "tiny"),
    ]
    clean_rows += [row for row in make_edge_case_rows() if len(row[1] or "") > 100]
    bad_rows = [(300 + n, corrupted_texts[n % 4]) for n in range(400)] + [
        (202, corrupted_texts[1], "en", "tiny")
    ]
    bad_rows += [(101, corrupted_texts[0])] + [
        row for row in make_edge_case_rows() if len(row[1] or "") <= 100
    ]
    docs_df = with_conflicting_columns(make_df(spark, clean_rows + bad_rows))
    filtered_df = quality.drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(
        row[:2] for row in clean_rows
    )


def test_robust_fit_ignores_outlier_cluster(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.8, 0], [0.8, 1, -0.3], [0, -0.3, 2]])
    clean = rng.multivariate_normal([5, -1, 0], covariance, 6000)
    contaminated = np.vstack([clean[:1500], rng.normal([9, -6, 0], 0.5, (500, 3))])
    table = pa.table(
        {
            "cell": [0] * len(clean) + [1] * len(contaminated),
            "x": [*clean, *contaminated],
        }
    )
    fits = {
        row["cell"]: row
        for row in records(robust.fit(spark.createDataFrame(table), [0.01] * 3, 0.6))
    }
    assert np.linalg.inv(np.reshape(fits[0]["precision"], (3, 3))) == pytest.approx(
        covariance, abs=0.2
    )
    assert fits[1]["center"] == pytest.approx([5, -1, 0], abs=0.15)

    # Check convergence: another concentration step (C-step) selects nearly the same support.
    centered = contaminated - fits[1]["center"]
    distances = np.einsum(
        "ij,jk,ik->i", centered, np.reshape(fits[1]["precision"], (3, 3)), centered
    )
    support_indices = np.argsort(distances)[:1200]
    assert support_indices.max() < 1500
    assert contaminated[support_indices].mean(axis=0) == pytest.approx(
        fits[1]["center"], abs=0.02
    )


@pytest.mark.parametrize(
    "degrees, quantile", [(1, 3.841), (2, 5.991), (7, 14.067), (10, 18.307)]
)
def test_chi_square_quantiles(degrees, quantile):
    assert robust.chi_square_quantile(0.95, degrees) == pytest.approx(
        quantile, abs=0.001
    )
