"""Read a directory of input files as numbered lines, in parallel splits.

Each file under the directory is a separate input, identified by its relative path. With `in_parts`,
each subdirectory is instead one logical file whose parts are ordered by name. A file must be
complete when it appears, so move it in only after it is fully written.

Id assignment and sampling depend on file order, but Spark doesn't provide line numbers. The scan
therefore records each line's split and its position within the task, then uses per-split line
counts to derive line numbers without shuffling the lines.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from hashlib import blake2b
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    split,
    url_decode,
    when,
)

from remitlens.functions.csv_lines import is_blank
from remitlens.operators.joins import materialize_lookup
from remitlens.sources.filesystem import FileStatus, Location, literal_path
from remitlens.sources.scratch import materialize_partitioned

_SPLIT_KEY = ["_path", "_split_start"]
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_SCHEME_AND_HOST_PATTERN = r"^[^/]*:(//[^/]*)?"


@dataclass(frozen=True, order=True)
class InputFile:
    """Metadata for an input file. `is_hidden` means Spark readers skip it because of its name."""

    file_name: str
    path: str
    file_id: int
    size: int
    modified: int
    is_hidden: bool
    in_parts: bool


def list_files(
    spark: SparkSession, input_dir: str, in_parts: bool = False
) -> list[InputFile]:
    """List the directory's files sorted by name, including hidden files."""
    root = Location(spark, input_dir)
    return _to_input_files(str(root), root.files(), in_parts)


def read_lines(
    spark: SparkSession,
    input_dir: str,
    file_names: Sequence[str] | None = None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    is_row: Column | None = None,
    in_parts: bool = False,
) -> DataFrame:
    """Read `file_name`, `line_no` and `line_text` from all files, or only those in `file_names`.

    `row_no` is the 1-based index of a file's data rows: the lines after the header that satisfy
    `is_row` (non-blank by default). It is null for all other lines.

    The lines are materialized to scratch storage once, because positions within a task aren't
    stable across scans. `transform` runs before that and may add or change columns, but must
    preserve every row and its position.
    """
    root = str(Location(spark, input_dir))
    paths = [root] if file_names is None else [f"{root}/{name}" for name in file_names]
    text_df = spark.read.text(
        list(map(literal_path, paths)), lineSep="\n", recursiveFileLookup=True
    )
    line = col("value")
    line_without_cr = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    lines_df = text_df.select(
        col("_metadata.file_path").alias("_path"),
        col("_metadata.file_block_start").alias("_split_start"),
        line_without_cr.alias("line_text"),
    )
    transformed_df = transform(lines_df)
    is_row = ~is_blank(col("line_text")) if is_row is None else is_row
    helper_cols = {
        "_line_place": monotonically_increasing_id(),
        "_is_row": is_row.cast("int"),
    }
    materialized_df = materialize_partitioned(
        transformed_df.withColumns(helper_cols), "_is_row", "_line_place"
    )
    # Data rows are stored in their own partition, so their row index excludes other lines.
    indexed_df = materialized_df.withColumn("_row_place", col("_metadata.row_index"))

    line_no = col("_line_place") + col("_line_shift")
    row_no = col("_row_place") + col("_row_shift")
    return indexed_df.join(
        materialize_lookup(_compute_split_offsets(indexed_df, root, in_parts)),
        _SPLIT_KEY,
    ).select(
        "file_name",
        line_no.alias("line_no"),
        when((col("_is_row") == 1) & (line_no > 1), row_no).alias("row_no"),
        *transformed_df.drop(*_SPLIT_KEY).columns,
    )


def file_stream_options(files_per_batch: int) -> dict[str, str | int]:
    """Return file stream options, overriding Spark's default of skipping files over a week old."""
    return {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}


def stream_new_files(
    spark: SparkSession, input_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream the `path` of each file or part file that arrives in the directory."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files_df = reader.load(
        str(input_dir), recursiveFileLookup=True, **file_stream_options(files_per_batch)
    )
    return files_df.select("path")


def list_batch_files(
    batch_df: DataFrame, input_dir: str, in_parts: bool
) -> list[InputFile]:
    """List the logical files in a micro-batch of paths, including all their current parts."""
    root = Location(batch_df.sparkSession, input_dir)
    paths = (row.path.removeprefix(f"{root}/") for row in batch_df.collect())
    statuses = [
        part._replace(name=f"{name}/{part.name}".removesuffix("/"))
        for name in {_logical_file_name(path, in_parts) for path in paths}
        for part in (root / name).files()
    ]
    return _to_input_files(str(root), statuses, in_parts)


def _logical_file_name(path: str, in_parts: bool) -> str:
    return path.partition("/")[0] if in_parts else path


def _to_input_files(
    root: str, statuses: list[FileStatus], in_parts: bool
) -> list[InputFile]:
    files = []
    for name, parts in groupby(
        statuses, lambda part: _logical_file_name(part.name, in_parts)
    ):
        if not name:
            raise NotADirectoryError(f"{root} is a file, not a folder of files")
        paths, sizes, mtimes = zip(*parts)
        file_id = int.from_bytes(
            blake2b(f"{root}/{name}".encode()).digest()[:8], signed=True
        )
        is_hidden = any(re.search("(^|/)[._]", path) for path in paths)
        files.append(
            InputFile(
                name,
                f"{root}/{name}",
                file_id,
                sum(sizes),
                max(mtimes),
                is_hidden,
                paths != (name,),
            )
        )
    return sorted(files)


def _compute_split_offsets(
    indexed_df: DataFrame, root: str, in_parts: bool
) -> DataFrame:
    """Compute each split's `file_name` and the offsets from positions to line and row numbers."""
    root_depth = re.sub(_SCHEME_AND_HOST_PATTERN, "", root).rstrip("/").count("/")
    path_segments = split(
        regexp_replace("_path", _SCHEME_AND_HOST_PATTERN, ""),
        "/",
        root_depth + 2 + in_parts,
    )
    encoded_name = path_segments[root_depth + 1]
    # The path is URI-encoded, so '+' is a literal plus and must not be decoded as a space.
    file_name = url_decode(replace(encoded_name, lit("+"), lit("%2B")))
    split_stats_df = indexed_df.groupBy(*_SPLIT_KEY).agg(
        count("*").alias("lines"),
        F.max("_line_place").alias("last_line"),
        F.sum("_is_row").alias("rows"),
        F.max(col("_row_place") * col("_is_row")).alias("last_row"),
        min_by("_is_row", "_line_place").alias("starts_with_row"),
    )
    running_window = Window.partitionBy("file_name").orderBy(*_SPLIT_KEY)
    rows_after_header = F.sum("rows").over(running_window) - first(
        "starts_with_row"
    ).over(running_window)
    return split_stats_df.withColumn("file_name", file_name).select(
        *_SPLIT_KEY,
        "file_name",
        (F.sum("lines").over(running_window) - col("last_line")).alias("_line_shift"),
        (rows_after_header - col("last_row")).alias("_row_shift"),
    )
