"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def or_empty(column: Column | str = "text") -> Column:
    """Replace nulls in a text column with the empty string."""
    return F.coalesce(column, F.lit(""))


def utf8(column: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return or_empty(column).cast("binary")


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def row_key() -> Column:
    """Return a composite key of ``doc_id`` and text hash, which distinguishes documents with null or duplicate ids."""
    return F.struct(F.col("doc_id"), F.xxhash64(or_empty()).alias("text_hash"))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate or copy it for each element in a higher-order array function, making the cost
    quadratic in the text length.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]
