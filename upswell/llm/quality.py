"""Document quality rules based on text signals and per-host boilerplate line detection.

Uses only Spark built-in functions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upswell.functions.names import temp_column_name
from upswell.llm.columns import WORD_PATTERN, evaluate_once, or_empty, row_key
from upswell.llm.frames import (
    left_join_lookup,
    materialize_to_scratch,
    with_struct_fields,
)
from upswell.operators.skew import salted_join

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_WINDOW_WORDS = 3
_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for text quality, boilerplate detection and the minimum content remaining after cleaning.

    A line is boilerplate for a host if it appears in more than ``max_line_documents`` of that host's documents. For
    small hosts, ``min_line_documents`` is enough if the fraction of documents with the line exceeds ``max_line_share``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 20
    min_line_documents: int = 5
    max_line_share: float = 0.1
    min_remaining_share: float = 0.3


def apply_quality_rules(
    docs_df: DataFrame,
    rules: QualityRules = QualityRules(),
    host: Column | str = "source",
) -> DataFrame:
    """Evaluate the quality rules for each document and add ``clean_text`` with boilerplate removed.

    Also adds the ``compute_text_signals`` counts, ``n_removed_lines``, ``n_removed_chars`` (including one newline per
    line) and three flags: ``base_failed`` (too few words or too repetitive), ``depleted`` (too little text remains) and
    ``kept`` (neither flag is set).

    ``host`` may be an expression, such as ``parse_url(url, 'HOST')``; a null host forms its own group. Identical texts
    are counted once, so duplicate documents and rows never turn an article into boilerplate and are left for
    deduplication. Null and empty texts have zero counts and fail. Blank lines are never removed.
    """
    boilerplate_df = _find_boilerplate_by_document(docs_df, rules, host)
    size_col = temp_column_name()
    # Compute signals before the join to avoid shuffling text when the caller only selects the flags.
    signals_df = with_struct_fields(
        docs_df, compute_text_signals(or_empty())
    ).withColumn(size_col, F.length(or_empty()) + 1)
    removed_lines = F.coalesce("removed_lines", F.array())
    removed_chars = F.zeroifnull("n_removed_chars")
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    depleted = F.col(size_col) - removed_chars < rules.min_remaining_share * F.col(
        size_col
    )
    output_columns = {
        "removed_lines": removed_lines,
        "n_removed_lines": F.size(removed_lines).cast("long"),
        "n_removed_chars": removed_chars,
        "clean_text": _remove_lines(or_empty(), removed_lines),
        "base_failed": base_failed,
        "depleted": depleted,
        "kept": ~base_failed & ~depleted,
    }
    # A shuffle hash join avoids sorting the texts and keeps the query plan the same regardless of input size.
    return (
        left_join_lookup(signals_df, row_key(), boilerplate_df.hint("shuffle_hash"))
        .withColumns(output_columns)
        .drop(size_col)
    )


def compute_text_signals(text: Column) -> Column:
    """Return a struct of quality signals for a non-null text column.

    The fields count words (``n_words``), code points in words (``word_chars``), markup characters (``n_symbols``),
    non-blank lines that duplicate an earlier line (``n_dup_lines``), and words covered by a repeated trigram
    (``n_repeat_words``).
    """
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_signals(words: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": evaluate_once(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": F.when(
                F.size(words) > _WINDOW_WORDS, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in fields.items()]
        )

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), build_signals
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Only n-grams with matching hashes are compared word by word."""

    def pack_hash_and_position(position: Column) -> Column:
        ngram_hash = F.xxhash64(
            *[F.get(words, position + offset) for offset in range(_WINDOW_WORDS)]
        )
        return F.shiftleft(ngram_hash, _POSITION_BITS).bitwiseOR(position)

    def resolve_ngram(packed: Column) -> Column:
        position = packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return F.struct(
            F.slice(words, position + 1, _WINDOW_WORDS).alias("words"),
            position.alias("at"),
        )

    packed_ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS), pack_hash_and_position
    )
    candidates = _find_duplicates_by_key(
        packed_ngrams, lambda packed: F.shiftright(packed, _POSITION_BITS)
    )
    repeated_ngrams = _find_duplicates_by_key(
        F.transform(candidates, resolve_ngram), lambda ngram: ngram.words
    )
    covered_positions = F.transform(
        repeated_ngrams,
        lambda ngram: F.sequence(ngram.at, ngram.at + (_WINDOW_WORDS - 1)),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items whose key occurs more than once. Items with equal keys must be adjacent when sorted."""

    def filter_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                *[key(F.get(sorted_items, i + offset)) for offset in (-1, 1)]
            ),
        )

    return evaluate_once(F.sort_array(items), filter_duplicates)


def _normalise_line(line: Column) -> Column:
    """Normalise case, whitespace and numbers (such as dates and counters) so that variants of a line compare equal."""
    return F.trim(
        F.regexp_replace(
            F.regexp_replace(F.lower(line), _IRREGULAR_WHITESPACE_PATTERN, " "),
            "[0-9]+",
            "0",
        )
    )


def _find_boilerplate_by_document(
    docs_df: DataFrame, rules: QualityRules, host: Column | str
) -> DataFrame:
    """Return the indices and total length of boilerplate lines for each affected document, by row key."""
    keyed_df = docs_df.select(
        row_key().alias("key"), F.xxhash64(host).alias("host"), "text"
    )
    exploded_df = keyed_df.select(
        "key", "host", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    lines_df = materialize_to_scratch(
        exploded_df.filter(F.col("line").rlike(WORD_PATTERN)).select(
            "key",
            "host",
            "number",
            F.xxhash64(_normalise_line(F.col("line"))).alias("line_hash"),
            (F.length("line") + 1).alias("chars"),
        )
    )
    boilerplate_df = salted_join(
        lines_df,
        materialize_to_scratch(_find_frequent_lines(lines_df, rules)),
        ["host", "line_hash"],
        "left_semi",
    )
    by_document_df = boilerplate_df.groupBy("key").agg(
        F.collect_set(F.struct("number", "chars")).alias("lines")
    )
    return materialize_to_scratch(
        by_document_df.select(
            "key",
            F.sort_array("lines.number").alias("removed_lines"),
            F.aggregate(
                "lines.chars", F.lit(0).cast("long"), lambda acc, x: acc + x
            ).alias("n_removed_chars"),
        )
    )


def _find_frequent_lines(lines_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the ``(host, line_hash)`` pairs that meet the boilerplate frequency thresholds.

    Distinct counts also group by document in their first stage, which spreads skewed hosts and lines across all tasks.
    """
    doc_count = F.count_distinct("key.text_hash")
    host_counts_df = lines_df.groupBy("host").agg(doc_count.alias("on_host"))
    line_counts_df = lines_df.groupBy("host", "line_hash").agg(
        doc_count.alias("with_line")
    )
    exceeds_max_docs = F.col("with_line") > rules.max_line_documents
    meets_min_docs = F.col("with_line") >= rules.min_line_documents
    candidates_df = salted_join(
        materialize_to_scratch(
            line_counts_df.filter(exceeds_max_docs | meets_min_docs)
        ),
        host_counts_df,
        ["host"],
    )
    frequent_df = candidates_df.filter(
        exceeds_max_docs
        | (F.col("with_line") > rules.max_line_share * F.col("on_host"))
    )
    return frequent_df.select("host", "line_hash")


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_indices
        )
        return F.array_join(
            F.transform(remaining_indices, lambda i: F.get(lines, i)), "\n"
        )

    return F.when(
        F.size(line_indices) > 0,
        evaluate_once(F.split(text, "\n"), join_remaining_lines),
    ).otherwise(text)
