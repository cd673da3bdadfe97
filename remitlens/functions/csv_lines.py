"""Strict parsing of CSV lines.

Spark's CSV reader repairs stray quotes and doesn't expose line numbers. A load must reject
malformed lines and report their position, so it reads raw text and splits it with these
expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substring,
    trim,
    when,
)

# A quoted field, where "" is an escaped quote, or an unquoted one that doesn't start with a quote.
# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'


def is_blank(line: Column) -> Column:
    """Check whether a line is null, empty or only spaces."""
    return line.isNull() | (trim(line) == "")


def split_line(line: Column, num_fields: int) -> Column:
    """Split a line, keeping quotes; return null unless it has exactly `num_fields` valid fields."""
    separator_count = octet_length(line) - octet_length(replace(line, lit(",")))
    plain_fields = when(separator_count == num_fields - 1, split(line, ","))
    quoted_fields = when(
        line.rlike(
            rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN})){{{num_fields - 1}}}\z"
        ),
        regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1),
    )
    return when(line.contains('"'), quoted_fields).otherwise(plain_fields)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a `split_line` field and unescape doubled quotes."""
    content = substring(field, 2, length(field) - 2)
    unescaped = replace(content, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)
