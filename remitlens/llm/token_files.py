"""Write a corpus as binary token files in `doc_id` order, and read it back.

Texts are range-partitioned and sorted once. Each task encodes its partition and writes files of
bounded size, whose names sort in corpus order. A Parquet manifest records each file's start offset
in the global token stream. The output is published atomically once all of it is written.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index, xxhash64

from remitlens.errors import TableStateError
from remitlens.llm.batches import pieces, to_utf8_bytes
from remitlens.llm.sharing import broadcast
from remitlens.llm.token_encoder import TokenEncoder
from remitlens.llm.token_format import TokenFile, serialize_token_file
from remitlens.operators.joins import materialize_lookup
from remitlens.operators.running import running_sum, with_running_aggregates
from remitlens.sources import scratch
from remitlens.sources.filesystem import Location, literal_path
from remitlens.sources.tables import range_partition_and_sort
from remitlens.sources.versions import publish_version, resolve_published_path

_DOCUMENT_BATCH_SIZE = 1024
_WRITE_BUFFER_BYTES = 1 << 20


def write_tokens(
    docs: DataFrame, folder: str, encoder: TokenEncoder, file_bytes: int = 32 << 20
) -> str:
    """Overwrite `folder` with the encoded `docs` and return the output path.

    Files roll over after the document that brings them to `file_bytes`. Executors write through
    PyArrow, so `folder` must be on a shared file system that it supports.

    A null or empty text encodes to just the end id. Null ids sort first, ties on id are broken by
    text hash, and duplicate rows are preserved. Long texts are not truncated, other columns are
    ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    broadcast_encoder = broadcast(spark, encoder)

    def write_version(path: str) -> None:
        uri = Location(spark, f"{path}/tokens").uri().replace("s3a://", "s3://", 1)

        def write_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for file_index, (doc_ids, ids) in enumerate(
                _encode_file_batches(batches, broadcast_encoder.value, file_bytes)
            ):
                file_name = f"part-{TaskContext.get().partitionId():08d}-{file_index:05d}.tokens"
                _write_atomically(
                    uri,
                    file_name,
                    serialize_token_file(doc_ids, ids, broadcast_encoder.value.id_type),
                )
                n_tokens = (
                    sum(map(len, ids)) // broadcast_encoder.value.id_type.itemsize
                )
                yield pa.record_batch(
                    {"file": [file_name], "n_docs": [len(ids)], "n_tokens": [n_tokens]}
                )

        sorted_texts = range_partition_and_sort(texts, "doc_id", xxhash64("text"))
        files = sorted_texts.mapInArrow(
            write_partition, "file string, n_docs bigint, n_tokens bigint"
        )
        cumulative_tokens = running_sum(col("n_tokens"))
        manifest = with_running_aggregates(
            scratch.materialize(files), [], ["file"], end=cumulative_tokens
        )
        manifest = manifest.withColumn("file_start", col("end") - col("n_tokens")).drop(
            "end"
        )
        manifest.write.parquet(f"{path}/manifest")

    return publish_version(spark, folder, write_version)


def read_tokens(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """Read one row per document, with its `doc_id`, token `ids` and global token offset `start`.

    `ids` is an array, or binary little-endian unsigned 32-bit integers if `packed` is set.
    Raises TableStateError if a file listed in the manifest is missing.
    """
    path = literal_path(resolve_published_path(spark, folder))
    manifest = materialize_lookup(
        spark.read.parquet(f"{path}/manifest").select("file", "file_start")
    )
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.tokens")
    file_name = substring_index("path", "/", -1).alias("file")
    files = reader.format("binaryFile").load(path).select(file_name, "content")
    if missing := manifest.select("file").subtract(files.select("file")).first():
        raise TableStateError(f"{folder} lacks the token file {missing.file}")
    schema = "file string, doc_id bigint, offset bigint, ids " + (
        "binary" if packed else "array<int>"
    )
    docs = files.mapInArrow(partial(_read_document_batches, packed), schema).join(
        manifest, "file"
    )
    return docs.select(
        "doc_id", (col("file_start") + col("offset")).alias("start"), "ids"
    )


def _encode_file_batches(
    batches: Iterable[pa.RecordBatch], encoder: TokenEncoder, file_bytes: int
) -> Iterator[tuple[list[int | None], list[bytes]]]:
    doc_ids, encoded_docs, buffered_bytes = [], [], 0
    for batch in pieces(batches):
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(to_utf8_bytes(batch["text"]))
        ):
            doc_ids.append(doc_id)
            encoded_docs.append(ids)
            buffered_bytes += len(ids)
            if buffered_bytes >= file_bytes:
                yield doc_ids, encoded_docs
                doc_ids, encoded_docs, buffered_bytes = [], [], 0
    if encoded_docs:
        yield doc_ids, encoded_docs


def _write_atomically(folder_uri: str, file_name: str, chunks: Iterable[bytes]) -> None:
    """Write to a temporary file, then rename it. A retried task rewrites the same file."""
    filesystem, folder = FileSystem.from_uri(folder_uri)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.draft-{uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, buffer_size=_WRITE_BUFFER_BYTES
    ) as stream:
        for chunk in chunks:
            stream.write(chunk)
    filesystem.move(temp_path, f"{folder}/{file_name}")


def _read_document_batches(
    packed: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_name, content in zip(batch["file"], batch["content"]):
            token_file = TokenFile(memoryview(content.as_buffer()))
            for start in range(0, len(token_file), _DOCUMENT_BATCH_SIZE):
                stop = min(start + _DOCUMENT_BATCH_SIZE, len(token_file))
                offsets = token_file.boundaries.select(start, stop + 1).astype(np.int64)
                yield pa.record_batch(
                    {
                        "file": pa.repeat(file_name, stop - start),
                        "doc_id": pa.array(token_file.doc_ids(start, stop), pa.int64()),
                        "offset": offsets[:-1],
                        "ids": _build_token_id_array(token_file.ids, offsets, packed),
                    }
                )


def _build_token_id_array(
    all_ids: np.ndarray, offsets: np.ndarray, packed: bool
) -> pa.Array:
    ids = all_ids[offsets[0] : offsets[-1]].astype("<i4")
    relative_offsets = (offsets - offsets[0]).astype(np.int32)
    if not packed:
        return pa.ListArray.from_arrays(relative_offsets, ids)
    buffers = [None, pa.py_buffer(relative_offsets * ids.itemsize), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
