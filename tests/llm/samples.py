"""Small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import collect_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "key",
    "count",
    "start",
    "place",
    "bytes",
    "_salt",
    "owner",
    "host",
    "mask",
    "weight",
    "odd.name",
]

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouéü"]


def random_text(seed: object, num_words: int) -> str:
    """Generate deterministic random words. Different seeds give unrelated texts, regardless of length."""
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


# Null, empty, blank and very long texts; null, duplicate and extreme ids; duplicate texts and rows; special characters.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\n\r\x0b\x0c ", None),
    (4, random_text("long", 30_000), "b"),
    (5, random_text("copy", 80), "a"),
    (6, random_text("copy", 80), "b"),
    (7, random_text("copy", 80).upper(), None),
    (8, random_text("repeated row", 70), "a"),
    (8, random_text("repeated row", 70), "a"),
    (9, random_text("shared id", 60), "a"),
    (9, random_text("same id, other text", 60), "b"),
    (None, random_text("no id", 90), "a"),
    (None, random_text("no id either", 90), "a"),
    (None, random_text("copy", 80), "a"),
    (
        -(2**63),
        "Nul\x00byte no\xa0break 日本語 😀 <|endoftext|> İ it's  \n\n 12,5 #*$",
        "é",
    ),
    (2**63 - 1, "a" * 1500, "Z"),
    (0, "One Two", "Z"),
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text, source) rows and add ``CONFLICTING_COLUMNS``."""
    return make_df(spark, DOCUMENTS_SCHEMA, rows).select(
        "*", *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS]
    )


def make_document_rows(texts: Iterable[str | None], source: str = "a") -> list[tuple]:
    """Build one document row per text, with sequential ids starting at 0."""
    return [(doc_id, text, source) for doc_id, text in enumerate(texts)]


def collect_results(result_df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns, asserting that the extra columns from ``make_documents_df`` were preserved."""
    rows = collect_rows(
        result_df, *columns, *[f"`{name}`" for name in CONFLICTING_COLUMNS]
    )
    assert all(set(row[len(columns) :]) == {"mine"} for row in rows)
    return [row[: len(columns)] for row in rows]
