"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per partition and aggregates the counts in Spark. The model is a matrix of
languages by hash buckets, so its size is independent of corpus size. Prediction needs no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from remitlens.llm.batches import lengths_to_offsets, pieces, to_utf8_bytes
from remitlens.llm.sharing import broadcast

UNDETERMINED = "und"
# Limit on languages times buckets, which caps the broadcast at 128 MB.
MAX_MODEL_CELLS = 1 << 25

_CODE_POINT_BATCH_SIZE = 1 << 15
# Fibonacci hashing: an odd multiplier near 2 ** 32 / golden ratio mixes evenly into the high bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHasher:
    """Maps lowercased n-grams of 1 to `longest` characters to `2 ** bits` buckets."""

    longest: int = 4
    bits: int = 17

    def sparse_rows(
        self, texts: list[str]
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield hashed n-grams in compressed sparse row (CSR) blocks of bounded size.

        Each block is (row slice, bucket index per n-gram, row offsets into those indices). A long
        text may span blocks. Texts are padded with a space on each side, so no row is empty.
        """
        padded = [f" {text.lower()} " for text in texts]
        code_points = np.frombuffer(
            "".join([*padded, " " * self.longest]).encode("utf-32-le"), np.uint32
        )
        offsets = lengths_to_offsets([len(text) for text in padded])
        for start in range(0, offsets[-1], _CODE_POINT_BATCH_SIZE):
            stop = min(start + _CODE_POINT_BATCH_SIZE, offsets[-1])
            first_row, last_row = (
                np.searchsorted(offsets, [start, stop - 1], side="right") - 1
            )
            block_offsets = np.clip(offsets[first_row : last_row + 2], start, stop)
            text_ends = np.repeat(
                offsets[first_row + 1 : last_row + 2], np.diff(block_offsets)
            )
            buckets = self._buckets(
                code_points[start:], text_ends - np.arange(start, stop)
            )
            yield slice(first_row, last_row + 1), buckets, (
                block_offsets - start
            ) * self.longest

    def _buckets(
        self, code_points: np.ndarray, remaining_chars: np.ndarray
    ) -> np.ndarray:
        buckets = np.empty((len(remaining_chars), self.longest), np.intp)
        hashes = np.ones(len(remaining_chars), np.uint32)
        for offset in range(self.longest):
            hashes = (
                hashes * _HASH_MULTIPLIER ^ code_points[offset : offset + len(hashes)]
            ) * _HASH_MULTIPLIER
            in_bounds = remaining_chars > offset
            buckets[:, offset] = np.where(
                in_bounds, hashes >> (32 - self.bits), self.spare_bucket
            )
        return buckets.ravel()

    @property
    def spare_bucket(self) -> int:
        """Index of the final, zero-weight bucket for n-grams that overrun the end of their text."""
        return 1 << self.bits


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior and per-bucket log-likelihoods for each language."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    hasher: NgramHasher

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its posterior probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        scores = np.tile(self.log_priors[:, None], len(texts))
        for rows, buckets, offsets in self.hasher.sparse_rows(texts):
            for language_scores, weights in zip(scores, self.log_likelihoods):
                language_scores[rows] += np.add.reduceat(
                    weights.take(buckets), offsets[:-1], dtype=float
                )
        posterior = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        predictions = np.array(self.languages, object)[scores.argmax(axis=0)]
        has_letter = [any(map(str.isalpha, text)) for text in texts]
        return np.where(has_letter, predictions, UNDETERMINED), np.where(
            has_letter, posterior, 0.0
        )


def train(
    docs: DataFrame, hasher: NgramHasher = NgramHasher(), smoothing: float = 0.1
) -> LanguageModel:
    """Train on all rows with non-null `text` and `lang`. Rows are not deduplicated."""
    labelled = docs.select("lang", "text").dropna()
    max_languages = MAX_MODEL_CELLS >> hasher.bits
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"Over {max_languages} languages don't fit a model of {hasher.bits} hash bits."
        )
    languages = sorted(doc_counts)
    counts = _count_ngrams(labelled, languages, hasher)

    # Buckets never seen in training carry no information, so their weight stays zero.
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    log_likelihoods = np.zeros(counts.shape, np.float32)
    log_likelihoods[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    priors = np.array([doc_counts[language] for language in languages], float)
    return LanguageModel(
        languages, np.log(priors / priors.sum()), log_likelihoods, hasher
    )


def detect_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, predicted language `lang_pred` and probability `score` for each input row.

    Predictions use only the text. Null texts and texts without letters get `und` with a score of 0,
    as do all texts if the training set was empty. Ties go to the language that sorts first. Long
    texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    broadcast_model = broadcast(docs.sparkSession, model)

    def predict_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            predictions, scores = broadcast_model.value.predict(
                _decode_texts(batch["text"])
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": predictions, "score": scores}
            )

    texts = docs.select(col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(
        predict_partition, "doc_id bigint, lang_pred string, score double"
    )


def _count_ngrams(
    labelled: DataFrame, languages: list[str], hasher: NgramHasher
) -> np.ndarray:
    shape = (len(languages), hasher.spare_bucket + 1)
    language_offsets = {
        language: row * shape[1] for row, language in enumerate(languages)
    }

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in pieces(batches):
            cells = [
                language_offsets[language] for language in batch["lang"].to_pylist()
            ]
            for rows, buckets, offsets in hasher.sparse_rows(
                _decode_texts(batch["text"])
            ):
                np.add.at(
                    counts.ravel(),
                    buckets + np.repeat(cells[rows], np.diff(offsets)),
                    1,
                )
        counts[:, hasher.spare_bucket] = 0
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.ravel()[cells]})

    partial_counts = labelled.mapInArrow(count_partition, "cell bigint, n bigint")
    aggregated = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(shape)
    totals.ravel()[aggregated["cell"].to_numpy()] = aggregated["n"].to_numpy()
    return totals


def _decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in to_utf8_bytes(texts)]
