"""Filter documents using robust multivariate outlier detection within each language and source.

Two fixed rules apply first: minimum word count and maximum repetition. Each remaining document is
converted to a feature vector and scored by its Mahalanobis distance under a minimum covariance
determinant (MCD) fit. Unlike the sample mean and covariance, this fit is robust to low-quality
documents. Only built-in functions run on the executors, and no text is shuffled.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnull,
    lit,
    sqrt,
    when,
    xxhash64,
)

from remitlens.llm import documents, robust, text_statistics
from remitlens.llm.documents import DOCUMENT_KEY
from remitlens.operators.joins import materialize_lookup
from remitlens.sources import scratch

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Feature expressions and their standard deviation floors. Differences below the floor say nothing
# about quality, however uniform a source is. All features are independent of document length.
_QUALITY_FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / n_words)": 0.06,
    "sqrt(n_non_letters / word_chars)": 0.08,
    "sqrt(n_capitals / word_chars)": 0.08,
    "sqrt(n_doubled_words / n_words)": 0.09,
    "sqrt(n_dup_lines / n_words)": 0.07,
    "n_repeat_words / n_words": 0.07,
}


def assess_quality(
    docs: DataFrame,
    support_fraction: float = 0.6,
    tail_probability: float = 1e-5,
    min_group_texts: int = 50,
) -> DataFrame:
    """Return the `text_statistics.compute_text_counts` columns and a `kept` flag for each input row.

    `base_failed` marks rows with fewer than 10 words or more than 20% of their words in repeats.
    These have a null `distance` and are excluded from fitting. Other rows are kept unless the
    p-value of their distance, assuming normality, is below `tail_probability`. Each fit uses the
    most concentrated `support_fraction` of its group.

    Duplicate texts count once in a fit and get the same result within a group. A (language, source)
    group with fewer than `min_group_texts` texts falls back to its language's fit, or to the corpus
    fit if the language is also too small. Null is treated as a regular language or source, and null
    text as empty. `doc_id`, `text_hash`, `lang` and `source` identify the row; ids may be null or
    duplicated. Long texts are not truncated, other columns are ignored, and empty input returns no
    rows.
    """
    text_counts = text_statistics.compute_text_counts(documents.text_or_empty())
    doc_stats = docs.select(
        "doc_id", documents.text_hash(), "lang", "source", text_counts
    )
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    doc_stats = scratch.materialize(doc_stats.withColumn("base_failed", base_failed))
    with_features = doc_stats.withColumns(
        {
            "x": when(~col("base_failed"), array(*map(expr, _QUALITY_FEATURES))),
            "group": _cell_id("lang", "source"),
            "language": _cell_id("lang"),
        }
    )
    points = with_features.filter(~col("base_failed")).select(
        "group", "language", "text_hash", "x"
    )
    fits = _select_group_fits(
        scratch.materialize(points.distinct()), support_fraction, min_group_texts
    )

    max_distance = math.sqrt(
        robust.chi_square_quantile(1 - tail_probability, len(_QUALITY_FEATURES))
    )
    distance = F.round(
        sqrt(robust.squared_mahalanobis_distance(len(_QUALITY_FEATURES))), 6
    ).alias("distance")
    scored = with_features.join(materialize_lookup(fits), "group", "left").select(
        *doc_stats.columns, distance
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("distance") <= max_distance)
    )


def drop_low_quality(docs: DataFrame, **options: float) -> DataFrame:
    """Return the rows of `docs` that pass `assess_quality`, preserving duplicates."""
    rejected = assess_quality(docs, **options).filter(~col("kept"))
    return documents.without(docs, rejected, (*DOCUMENT_KEY, "lang", "source"))


def _cell_id(*column_names: str) -> Column:
    """Hash the columns into a grouping key. Null flags are included because xxhash64 skips nulls."""
    return xxhash64(lit(len(column_names)), *column_names, *map(isnull, column_names))


def _select_group_fits(
    points: DataFrame, support_fraction: float, min_texts: int
) -> DataFrame:
    """Return a fit per `group` from the finest level with enough texts: group, language or corpus."""
    group_counts = scratch.materialize(points.groupBy("group", "language").count())
    language_counts = group_counts.groupBy("language").agg(
        F.sum("count").alias("language_count")
    )
    cell = (
        when(col("count") >= min_texts, col("group"))
        .when(col("language_count") >= min_texts, col("language"))
        .otherwise(_cell_id())
    )
    group_to_cell = group_counts.join(
        materialize_lookup(language_counts), "language"
    ).select("group", cell.alias("cell"))
    cell_points = points.select(
        explode(array("group", "language", _cell_id())).alias("cell"), "x"
    )
    training_points = cell_points.join(
        materialize_lookup(group_to_cell.select("cell").distinct()), "cell"
    )
    fits = robust.fit(
        scratch.materialize(training_points),
        list(_QUALITY_FEATURES.values()),
        support_fraction,
    )
    return group_to_cell.join(fits, "cell").drop("cell")
