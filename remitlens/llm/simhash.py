"""Near-duplicate detection with SimHash fingerprints, bucketed by the pigeonhole principle.

If two fingerprints within Hamming distance k are split into k + 1 blocks, at least one block must
match. Distinct fingerprints are therefore bucketed by each block and compared only within a bucket.
Oversized buckets are split recursively in the same way, using k + 1 blocks of the bits not yet in
the bucket key. This preserves every match and keeps buckets within the size limit, even for very
large corpora or data skewed by many near-duplicates.
"""

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    size,
    struct,
)
from xxhash import xxh64_intdigest

from remitlens.llm import documents
from remitlens.llm.batches import (
    split_by_weight,
    lengths_to_offsets,
    pieces,
    to_utf8_bytes,
)
from remitlens.llm.documents import DOCUMENT_KEY
from remitlens.operators.frames import union_all
from remitlens.operators.joins import broadcast_if_small
from remitlens.operators.reachability import connected_components
from remitlens.sources import scratch

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = (1 << 16) - 1
_MEMBER_BATCH_SIZE = 1 << 16
# Fan-out of the spanning trees over connected fingerprints. Keeps them shallow without degree skew.
_TREE_DEGREE = 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: a bitwise majority vote over the word shingle hashes."""
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `doc_id`, `text_hash` and the bigint `fingerprint` for each input row."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive.")

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            fingerprints = [
                fingerprint(text, shingle_words)
                for text in to_utf8_bytes(batch["text"])
            ]
            yield batch.select(DOCUMENT_KEY).append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    texts = docs.select(col("doc_id").cast("bigint"), documents.text_hash(), "text")
    return texts.mapInArrow(
        fingerprint_batches, "doc_id bigint, text_hash bigint, fingerprint bigint"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket: int = 256,
) -> DataFrame:
    """Assign each input row to a group: a connected component of similar fingerprints.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer than
    `shingle_words` words is a single shingle. Fingerprints match within Hamming distance
    `max_distance`. `max_bucket` limits the comparisons per fingerprint and block without affecting
    the result.

    Returns the columns of `compute_fingerprints` plus `component_id`, the group's minimum id, and
    `is_representative`, which flags the row with that id and its exact duplicates.

    Null and empty texts have fingerprint 0 and are matched normally. Null ids sort last, so
    `component_id` is null only if every id in the group is null. Ties on id are broken by text
    hash. Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    fingerprints = scratch.materialize(compute_fingerprints(docs, shingle_words))
    sort_key = struct(isnull("doc_id").alias("lacks_id"), *DOCUMENT_KEY)
    fingerprint_stats = fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), count("*").alias("rows")
    )
    representatives = _find_group_representatives(
        scratch.materialize(fingerprint_stats), max_distance, max_bucket
    )
    representative = coalesce("first", sort_key)
    return fingerprints.join(representatives, "fingerprint", "left").select(
        *fingerprints.columns,
        representative["doc_id"].alias("component_id"),
        (representative == sort_key).alias("is_representative"),
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Deduplicate `docs` to exactly one row per `find_near_duplicates` group, by lowest id."""
    assignments = find_near_duplicates(docs, **options)
    copy_counts = assignments.groupBy(*DOCUMENT_KEY).agg(
        count("*").alias("rows"),
        F.max(col("is_representative").cast("int")).alias("copies"),
    )
    return documents.resample_documents(docs, copy_counts)


def build_similarity_edges(
    fingerprints: DataFrame, max_distance: int = 2, max_bucket: int = 256
) -> DataFrame:
    """Return `src`-`dst` edges with the same connectivity as all pairs of similar fingerprints.

    Fingerprints must be distinct. Each gets only a few edges, even with thousands of similar pairs.
    """
    if not 0 <= max_distance < 64 or max_bucket < 2**max_distance:
        raise ValueError(
            "max_distance must be 0 to 63, and max_bucket at least 2 ** max_distance."
        )

    def verify_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket_sizes = batch["members"].value_lengths().to_numpy()
            for start, stop in split_by_weight(bucket_sizes, _MEMBER_BATCH_SIZE):
                members = batch["members"][start:stop].flatten().to_numpy()
                yield _build_spanning_trees(
                    members, bucket_sizes[start:stop], max_distance
                )

    buckets = union_all(
        *_iter_bounded_buckets(fingerprints, max_distance + 1, max_bucket)
    )
    return buckets.mapInArrow(verify_candidates, "src bigint, dst bigint").distinct()


def _find_group_representatives(
    fingerprint_stats: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Map each fingerprint to its group's representative (`first`), skipping single-row groups."""
    edges = scratch.materialize(
        build_similarity_edges(fingerprint_stats, max_distance, max_bucket)
    )
    components = connected_components(edges).withColumnRenamed("vertex", "fingerprint")
    members = fingerprint_stats.join(components, "fingerprint", "left")
    members = members.filter(isnotnull("component") | (col("rows") > 1))
    group_key = coalesce("component", "fingerprint").alias("group")
    members = scratch.materialize(members.select("fingerprint", "first", group_key))
    representatives = scratch.materialize(
        members.groupBy("group").agg(F.min("first").alias("first"))
    )
    return members.drop("first").join(representatives, "group").drop("group")


def _iter_bounded_buckets(
    fingerprints: DataFrame, num_blocks: int, max_bucket: int
) -> Iterator[DataFrame]:
    """Yield, for each split level, the buckets of 2 to `max_bucket` `members` sharing a block."""
    pending, masks = fingerprints.select(
        "fingerprint", lit(0).cast("bigint").alias("mask")
    ), [0]
    bucket_key = ["mask", "block"]
    while masks:
        extended_masks = lit([_extend_mask(mask, num_blocks) for mask in masks]).cast(
            "array<array<bigint>>"
        )
        mask_map = map_from_arrays(lit(masks).cast("array<bigint>"), extended_masks)
        keyed = pending.select(
            "fingerprint", explode(mask_map[col("mask")]).alias("mask")
        )
        keyed = keyed.withColumn("block", col("fingerprint").bitwiseAND(col("mask")))
        oversized = keyed.groupBy(*bucket_key).count().filter(col("count") > max_bucket)
        oversized = scratch.save(oversized, masks=collect_set("mask"))
        if masks := sorted(oversized.figures["masks"]):
            oversized_keys = broadcast_if_small(oversized)
            pending = scratch.materialize(
                keyed.join(oversized_keys, bucket_key, "left_semi")
            )
            keyed = keyed.join(oversized_keys, bucket_key, "left_anti")
        buckets = keyed.groupBy(*bucket_key).agg(
            collect_list("fingerprint").alias("members")
        )
        yield buckets.filter(size("members") > 1).select("members")


def _extend_mask(mask: int, num_blocks: int) -> list[int]:
    """Split the unset bits round-robin into blocks and return `mask` plus each, as signed ints."""
    unset_bits = [
        bit
        for bit in (*(1 << shift for shift in range(63)), -(1 << 63))
        if not mask & bit
    ]
    return [mask + sum(unset_bits[block::num_blocks]) for block in range(num_blocks)]


def _build_spanning_trees(
    members: np.ndarray, bucket_sizes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare all pairs within each bucket and return tree edges for each connected component."""
    values, value_indices = np.unique(members, return_inverse=True)
    roots = np.arange(len(values))
    bits = members.view(np.uint64)
    bucket_ends = np.repeat(lengths_to_offsets(bucket_sizes)[1:], bucket_sizes)
    positions = np.arange(len(members))
    for offset in range(1, bucket_sizes.max()):
        positions = positions[positions + offset < bucket_ends[positions]]
        matches = positions[
            np.bitwise_count(bits[positions] ^ bits[positions + offset]) <= max_distance
        ]
        roots = _union_sets(
            roots, value_indices[matches], value_indices[matches + offset]
        )

    order = np.argsort(roots, kind="stable")
    tree_starts = np.searchsorted(roots[order], roots[order])
    index_in_tree = np.arange(len(order)) - tree_starts
    parents = order[tree_starts + (index_in_tree - 1) // _TREE_DEGREE]
    is_child = index_in_tree > 0
    return pa.record_batch(
        {"src": values[order[is_child]], "dst": values[parents[is_child]]}
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find over the pairs and return each element's root, the minimum of its set."""
    while (is_unmerged := roots[left] != roots[right]).any():
        root_pairs = np.sort(
            [roots[left[is_unmerged]], roots[right[is_unmerged]]], axis=0
        )
        np.minimum.at(roots, root_pairs[1], root_pairs[0])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
