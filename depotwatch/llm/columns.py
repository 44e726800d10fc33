"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert null to an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def split_words(text: Column | str) -> Column:
    """Split ``text`` on ASCII whitespace. Null text yields an empty array."""
    return extract_matches(sanitize_text(text), WORD_PATTERN)


def window_at(values: Column, start: Column, width: int) -> list[Column]:
    """Return ``width`` elements from ``start``, null-padded past the end. Much faster than ``slice`` in a lambda."""
    return [F.get(values, start + offset) for offset in range(width)]


def window_starts(values: Column, width: int) -> Column:
    """Return the start index of each sliding window. An array shorter than ``width`` counts as one window."""
    return F.sequence(F.lit(0), F.greatest(F.size(values) - width, F.lit(0)))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only A to Z, which preserves offsets and is locale-independent."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` uses it, even inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column of the same name."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct_col)
    return struct_df.withColumns(
        {
            name: F.col(temp_col)[name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)
