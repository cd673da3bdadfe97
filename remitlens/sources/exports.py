"""UTF-8 CSV exports with headers that round-trip unchanged and work with any CSV reader.

Files are placed directly in the output directory. A new export is staged first, so a failed write
leaves the previous export intact. The previous export is then archived under `_superseded/`, which
readers ignore.
"""

import re
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from remitlens.errors import TableStateError
from remitlens.sources.filesystem import Location, TemporaryFolder, literal_path

SUPERSEDED_MARKER = "_superseded"

# Escape quotes by doubling rather than with a backslash, and preserve surrounding whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files aren't splittable, so cap the number of rows per file.
_MAX_ROWS_PER_FILE = 1_000_000
_EXPORT_FILE_PATTERN = re.compile(r"export-\d{6}\.csv")
_SUCCESS_MARKER = "_SUCCESS"


def export_csv(df: DataFrame, output_dir: str) -> str:
    """Export `df` to `output_dir`, replacing any previous export, and return the qualified path."""
    writer = df.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=_MAX_ROWS_PER_FILE
    )
    return replace_export_files(df.sparkSession, output_dir, writer.csv)


def export_report(report_df: DataFrame, output_dir: str) -> DataFrame:
    """Export a small aggregated result as a single ordered file and read it back."""
    path = export_csv(report_df.coalesce(1), output_dir)
    return read_export(report_df.sparkSession, path, report_df.schema)


def replace_export_files(
    spark: SparkSession, output_dir: str, write: Callable[[str], None]
) -> str:
    """Replace the previous export in `output_dir` with the CSV files produced by `write`.

    The `_SUCCESS` marker is absent during the swap. Unrelated files are left untouched.
    """
    target = Location(spark, output_dir)
    staging = TemporaryFolder(spark, output_dir, "_temporary")
    try:
        write(f"{staging}/files")
        archive = target / f"{SUPERSEDED_MARKER}/{uuid4().hex[:12]}"
        for name in target.names():
            if name == _SUCCESS_MARKER or _EXPORT_FILE_PATTERN.fullmatch(name):
                (target / name).move_to(archive / f"{name}.old")
        for index, file in enumerate((staging / "files").files()):
            (staging / f"files/{file.name}").move_to(target / f"export-{index:06d}.csv")
        (target / _SUCCESS_MARKER).create_text("")
    finally:
        staging.remove()
    return str(target)


def read_export(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read an export or any CSV file with a header. Types are inferred if `schema` is omitted."""
    location = Location(spark, path)
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
    # This option defaults to NUL, which the parser would then drop from quoted fields.
    reader = reader.option("charToEscapeQuoteEscaping", '"')
    if any(map(_EXPORT_FILE_PATTERN.fullmatch, names := location.names())):
        if _SUCCESS_MARKER not in names:
            raise TableStateError(f"the export to {path} was interrupted; run it again")
        reader = reader.option("pathGlobFilter", "export-*.csv")
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return reader.csv(literal_path(str(location)))
