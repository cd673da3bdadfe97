"""Small synthetic corpora for tests."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
SYLLABLES = {
    "en": "th he in er an re on at nd st ing ly wh sh".split(),
    "de": "sch ein ung ver keit lich ü ö ß pf tz ach".split(),
    "el": "κα το με πο λη σι να ρε".split(),
}
# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    "text_hash row_key _row_key decision group_hash place group rows copies Size kept x count words"
    " fingerprint component_id spans site page file score path licenses findings weight a.b"
).split()


def generate_prose(seed, num_words=80, lang="en"):
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(f"{seed}{lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[i : i + 11]).capitalize() for i in range(0, num_words, 11)
    )
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def make_df(spark, rows, schema=DOCUMENTS_SCHEMA, partitions=3):
    """Create a DataFrame from tuples, defaulting omitted lang and source to `en` and `web`."""
    padded = [(*row, *(None, None, "en", "web")[len(row) :]) for row in rows]
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in padded], schema
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df):
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_edge_case_rows():
    """Return rows covering nulls, blank and very long texts, and duplicate IDs and rows."""
    return [
        (9001, None, "en", "web"),
        (9002, "", "en", "web"),
        (9003, " \t\n\x0b\x0c\r ", "en", "web"),
        (9004, generate_prose("a"), None, "web"),
        (9005, generate_prose("b"), "en", None),
        (None, generate_prose("c"), "en", "web"),
        (None, generate_prose("d"), "en", "web"),
        (None, None, None, None),
        (9006, generate_prose("e"), "en", "web"),
        (9006, generate_prose("e"), "en", "web"),
        (9007, generate_prose("f"), "en", "web"),
        (9007, generate_prose("g"), "en", "web"),
        (9008, generate_prose("long", 40_000), "en", "web"),
        (-(2**63), "É É é \x00 😀 İß x", "en", "web"),
        (2**63 - 1, "one", "en", "web"),
    ]


def records(df):
    return df.toArrow().to_pylist()
