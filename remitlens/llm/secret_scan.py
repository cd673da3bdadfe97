"""Detect and redact credentials using broad regexes and a random forest to filter false positives.

`list_candidates` extracts candidates for manual labeling, `train` fits a model to the labeled
findings, and `scan_secrets` applies the model to a corpus in one pass without a shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from remitlens.llm import documents
from remitlens.llm.batches import pieces, to_utf8_bytes
from remitlens.llm.forest import Forest, fit_forest
from remitlens.llm.secret_candidates import (
    LONGEST_WORD,
    SHORTEST_WORD,
    find_candidates,
    features,
)
from remitlens.llm.sharing import broadcast
from remitlens.sources import scratch

REDACTION = "[REDACTED]"

_CANDIDATE_FIELDS = ("before", "value", "after", "path")
_FINDING_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "stop": pa.int64(),
        "kind": pa.string(),
        "probability": pa.float64(),
    }
)
_CANDIDATE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64()}
    | dict.fromkeys(("kind", *_CANDIDATE_FIELDS), pa.string())
)
_SCAN_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "text_hash", "n_candidates"), pa.int64())
    | {"findings": pa.list_(_FINDING_TYPE), "redacted_text": pa.string()}
)
_TRAINING_PARTITIONS = 8


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest and the dictionary used to compute its features."""

    forest: Forest
    words: frozenset[str]


def list_candidates(docs: DataFrame, path_column: str | None = None) -> DataFrame:
    """Return one row per candidate to label: `doc_id`, `start`, `kind` and the fields `train` uses."""

    def extract_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = [
                {"doc_id": doc_id.as_py(), "path": path.as_py(), **candidate._asdict()}
                for doc_id, path, text in zip(
                    batch["doc_id"], batch["path"], _decode_texts(batch)
                )
                for candidate in find_candidates(text)
            ]
            yield pa.RecordBatch.from_pylist(rows, _CANDIDATE_SCHEMA)

    return _select_text_and_path(docs, path_column).mapInArrow(
        extract_candidates, from_arrow_schema(_CANDIDATE_SCHEMA)
    )


def train(
    findings: DataFrame,
    max_findings: int = 20_000,
    dictionary_size: int = 50_000,
    trees: int = 40,
    depth: int = 10,
    seed: int = 0,
) -> SecretModel:
    """Train a classifier on `value`, its context `before` and `after`, `path` and `is_secret`.

    Uses at most `max_findings` distinct rows, sampled by hash. The dictionary holds the most
    frequent words in their context. Rows with a null value or label are dropped, and other nulls
    are treated as empty strings. Raises ValueError unless both classes are present.
    """
    fields = (coalesce(name, lit("")).alias(name) for name in _CANDIDATE_FIELDS)
    labeled = findings.dropna(subset=["value", "is_secret"]).select(
        *fields, "is_secret"
    )
    labeled = scratch.save(labeled.distinct())
    sample_key = (
        shiftrightunsigned(xxhash64(lit(seed), *_CANDIDATE_FIELDS), 1) / 2.0**63
    )
    prefiltered = labeled.rows.where(sample_key * labeled.row_count <= 2 * max_findings)
    sample = scratch.save(
        prefiltered.orderBy(sample_key).limit(max_findings),
        secrets=count_if("is_secret"),
    )
    if not 0 < sample.figures["secrets"] < sample.row_count:
        raise ValueError("Training needs both secrets and false positives.")
    dictionary = _build_dictionary(sample.rows, dictionary_size)

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch[name].to_pylist() for name in _CANDIDATE_FIELDS))
            vectors = np.array([features(*row, dictionary) for row in rows], float)
            yield pa.record_batch(
                {"features": list(vectors), "label": batch["is_secret"]}
            )

    # Sort for reproducibility: the forest's bootstrap sampling depends on row order.
    sorted_sample = sample.rows.repartition(
        _TRAINING_PARTITIONS, *_CANDIDATE_FIELDS
    ).sortWithinPartitions(*_CANDIDATE_FIELDS)
    examples = sorted_sample.mapInArrow(
        extract_features, "features array<double>, label boolean"
    )
    return SecretModel(
        fit_forest(scratch.materialize(examples), trees, depth, seed), dictionary
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_column: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_candidates`, `findings` and `redacted_text` per input row.

    A finding is a candidate with a `probability` of at least `threshold`. It records the `kind` and
    the code point range [`start`, `stop`), never the secret itself. `redacted_text` is null when
    there are no findings.

    A null text or path is treated as empty. Duplicate rows and null ids are reported as usual.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    broadcast_model = broadcast(docs.sparkSession, model)

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            yield _scan_batch(batch, broadcast_model.value, threshold)

    return _select_text_and_path(docs, path_column).mapInArrow(
        scan_partition, from_arrow_schema(_SCAN_SCHEMA)
    )


def _select_text_and_path(docs: DataFrame, path_column: str | None) -> DataFrame:
    path = coalesce(path_column or lit(None), lit("")).alias("path")
    return docs.select(
        col("doc_id").cast("bigint"), documents.text_hash(), "text", path
    )


def _decode_texts(batch: pa.RecordBatch) -> list[str]:
    return [text.decode(errors="replace") for text in to_utf8_bytes(batch["text"])]


def _build_dictionary(findings: DataFrame, size: int) -> frozenset[str]:
    pattern = lit(rf"(?<!\p{{L}})[a-z]{{{SHORTEST_WORD},{LONGEST_WORD}}}(?!\p{{L}})")
    context_words = regexp_extract_all(
        lower(concat_ws(" ", "before", "after")), pattern, 0
    )
    word_counts = (
        findings.select(explode(context_words).alias("word")).groupBy("word").count()
    )
    top_words = word_counts.orderBy(desc("count"), "word").limit(size)
    return frozenset(top_words.toArrow()["word"].to_pylist())


def _scan_batch(
    batch: pa.RecordBatch, model: SecretModel, threshold: float
) -> pa.RecordBatch:
    texts = _decode_texts(batch)
    candidates_per_doc = [list(find_candidates(text)) for text in texts]
    vectors = [
        features(candidate.before, candidate.value, candidate.after, path, model.words)
        for path, candidates in zip(batch["path"].to_pylist(), candidates_per_doc)
        for candidate in candidates
    ]
    probabilities = iter(model.forest.probability(np.array(vectors, float)).tolist())
    findings_per_doc = [
        [
            (
                candidate.start,
                candidate.start + len(candidate.value),
                candidate.kind,
                probability,
            )
            for candidate, probability in zip(candidates, probabilities)
            if probability >= threshold
        ]
        for candidates in candidates_per_doc
    ]
    redacted = [
        _redact_text(text, findings) if findings else None
        for text, findings in zip(texts, findings_per_doc)
    ]
    candidate_counts = [len(candidates) for candidates in candidates_per_doc]
    return pa.record_batch(
        [
            batch["doc_id"],
            batch["text_hash"],
            candidate_counts,
            findings_per_doc,
            redacted,
        ],
        _SCAN_SCHEMA,
    )


def _redact_text(text: str, findings: list[tuple]) -> str:
    boundaries = [
        0,
        *(offset for start, stop, *_ in findings for offset in (start, stop)),
        len(text),
    ]
    return REDACTION.join(
        text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    )
