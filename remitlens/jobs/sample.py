"""Build and read the development sample, a verbatim copy of a delivery's first data lines."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from remitlens.defaults import SAMPLE_SIZE
from remitlens.errors import DataCheckError
from remitlens.jobs import ledger
from remitlens.operators.ranking import top_n_per_group, with_rank
from remitlens.plans.cleaning import is_data_line
from remitlens.schema import FIELDS, LINE_POSITION_SCHEMA
from remitlens.sources.delivery import list_files, read_lines
from remitlens.sources.exports import replace_export_files
from remitlens.sources.scratch import materialize
from remitlens.sources.tables import range_partition_and_sort

# Each line is written as a single field. Lines never contain a line feed, so using it for every
# special character prevents the CSV writer from quoting or escaping anything.
_VERBATIM_CSV_OPTIONS = {
    **dict.fromkeys(("sep", "quote", "escape", "comment"), "\n"),
    "lineSep": "\r\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_log = logging.getLogger(__name__)


def read_first_files(spark: SparkSession, folder: str, size: int) -> DataFrame:
    """Read a folder's first files, adding more until they contain at least `size` data lines."""
    files = list_files(spark, folder)
    ledger.plan_ingestion(files, folder, None).require_complete()
    file_names = [file.file_name for file in files]
    file_count = 1
    while file_count < len(file_names):
        lines_df = read_lines(spark, folder, file_names[:file_count])
        if lines_df.filter(is_data_line()).count() >= size:
            return lines_df
        file_count *= 8
    return read_lines(spark, folder)


def take_first_data_lines(lines_df: DataFrame, size: int) -> DataFrame:
    """Return the first `size` data lines in file order, with their `position`."""
    sample_df = top_n_per_group(
        lines_df.filter(is_data_line()),
        [],
        list(LINE_POSITION_SCHEMA),
        size,
        "position",
    )
    return sample_df.select("position", "line_text")


def require_row_count(df: DataFrame, expected: int) -> DataFrame:
    """Return `df` if it has exactly `expected` rows; otherwise raise DataCheckError."""
    if (actual := df.count()) != expected:
        raise DataCheckError(f"expected {expected} rows, found {actual}")
    return df


def write_sample(lines_df: DataFrame, folder: str, size: int = SAMPLE_SIZE) -> str:
    """Write the first `size` data lines in order as CSV files with headers, and return the path.

    If there are too few lines, nothing is written and any existing sample is preserved.
    """
    sample_df = require_row_count(
        materialize(take_first_data_lines(lines_df, size)), size
    )
    output_df = range_partition_and_sort(sample_df, "position").select(
        col("line_text").alias(",".join(FIELDS))
    )
    writer = output_df.write.options(**_VERBATIM_CSV_OPTIONS, header=True)
    path = replace_export_files(lines_df.sparkSession, folder, writer.csv)
    _log.info("Wrote a sample of %d rows to %s", size, path)
    return path


def read_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Read the data lines of the current sample, with their `position`."""
    lines_df = read_lines(spark, folder).filter(is_data_line())
    return with_rank(lines_df, [], list(LINE_POSITION_SCHEMA), "position").select(
        "position", "line_text"
    )
