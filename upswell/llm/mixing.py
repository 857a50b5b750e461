"""Mix sources to target weights by upsampling and downsampling their documents.

Uses only Spark built-in functions. Only per-source aggregates are shuffled, unless there are too many sources to
broadcast their sampling rates.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upswell.functions.names import temp_column_name
from upswell.llm.columns import or_empty, word_count
from upswell.llm.frames import left_join_lookup, materialize_to_scratch
from upswell.operators.skew import SkewAwareLookup, with_row_number

_RANDOM_BITS = 53


@dataclass(frozen=True)
class Mixture:
    """Target size and source weights for a data mixture.

    ``weights`` maps sources to weights; unlisted sources get 0. A sequence of weights is instead assigned round-robin
    to the sources in code point order, nulls last. The total word budget is ``budget`` times the corpus word count.
    Each source's sampling rate is capped at ``max_rate``, and the excess is redistributed to the other sources.

    Sampling variance can push a small source's relative error from its target above ``tolerance``. Such a source is
    resampled with the next seed, for up to ``draws`` seeds. If none is within tolerance, the closest is used. Setting
    ``draws=1`` disables resampling.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_rate: float = 4.0
    seed: int = 0
    tolerance: float = 0.02
    draws: int = 16

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.budget, self.max_rate, self.tolerance) < 0
            or self.draws < 1
        ):
            raise ValueError(
                "a mixture needs weights and a draw, and none of its numbers may be negative"
            )


def mix_sources(docs_df: DataFrame, config: Mixture) -> DataFrame:
    """Explode each ``plan_mix`` row into ``copies`` rows, with a zero-based ``copy`` index."""
    copies = F.col("copies")
    return plan_mix(docs_df, config).withColumn(
        "copy", F.explode(F.when(copies > 0, F.sequence(F.lit(0), copies - 1)))
    )


def plan_mix(docs_df: DataFrame, config: Mixture) -> DataFrame:
    """Add ``size`` (word count), ``source_size``, ``target``, ``rate`` and ``copies`` to each document.

    ``copies`` is the integer part of the rate, plus one with probability equal to the fractional part. Sampling hashes
    the seed, ID and text, so results are consistent across reruns, task retries and duplicate rows. A null source forms
    its own group. Null and empty texts have size 0, and a source with no words has rate 0.
    """
    doc_sizes_df = materialize_to_scratch(_get_document_sizes(docs_df))
    draw_col = temp_column_name()
    with_rates_df = _join_on_source(
        docs_df, _select_draws(doc_sizes_df, config).withColumnRenamed("draw", draw_col)
    )
    copies = _sample_copy_count(_hash_document(), config.seed, F.col(draw_col))
    return with_rates_df.withColumns(
        {"size": word_count(or_empty()), "copies": copies}
    ).drop(draw_col)


def compute_sampling_rates(docs_df: DataFrame, config: Mixture) -> DataFrame:
    """Return the word count (``source_size``), ``weight``, ``target`` word count and ``rate`` for each ``source``."""
    return _compute_rates_from_sizes(_get_document_sizes(docs_df), config)


def _hash_document() -> Column:
    return F.xxhash64("doc_id", or_empty())


def _get_document_sizes(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(
        "source",
        word_count(or_empty()).alias("size"),
        _hash_document().alias("identity"),
    )


def _join_on_source(df: DataFrame, source_stats_df: DataFrame) -> DataFrame:
    """Left join on ``source``, wrapping the join key in a struct to make it null-safe."""
    lookup_df = source_stats_df.withColumn("key", F.struct("source")).drop("source")
    return left_join_lookup(
        df,
        F.struct("source"),
        lookup_df,
        lambda left, right, on, how: SkewAwareLookup(right, *on).join(left, how),
    )


def _sample_copy_count(doc_hash: Column, seed: int, draw: Column) -> Column:
    """Stochastically round ``rate`` to an integer, rounding up with probability equal to its fractional part."""
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), draw, doc_hash), 64 - _RANDOM_BITS
    )
    base_copies = F.floor("rate")
    return base_copies + (
        random_bits / float(1 << _RANDOM_BITS) < F.col("rate") - base_copies
    ).cast("long")


def _select_draws(doc_sizes_df: DataFrame, config: Mixture) -> DataFrame:
    """Return each source's sampling rate and selected ``draw``, evaluating all draws in a single aggregation."""
    rates_df = _compute_rates_from_sizes(doc_sizes_df, config).drop("weight")
    target = F.col("target")

    def score_draw(draw: int) -> Column:
        sampled_words = F.sum(
            F.col("size")
            * _sample_copy_count(F.col("identity"), config.seed, F.lit(draw))
        )
        error = F.greatest(F.abs(sampled_words - target), config.tolerance * target)
        return F.struct(error.alias("miss"), F.lit(draw).alias("draw"))

    best = F.array_min(F.array(*map(score_draw, range(config.draws))))
    return (
        _join_on_source(doc_sizes_df, rates_df)
        .groupBy(*rates_df.columns)
        .agg(best.draw.alias("draw"))
    )


def _compute_rates_from_sizes(doc_sizes_df: DataFrame, config: Mixture) -> DataFrame:
    source_sizes_df = materialize_to_scratch(
        doc_sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources_df = materialize_to_scratch(
        _with_weights(source_sizes_df, config.weights).withColumn(
            "cap", F.col("source_size") * config.max_rate
        )
    )
    target = F.least(
        "cap", F.col("weight") * _solve_words_per_weight(sources_df, config.budget)
    )
    rate = F.least(
        F.zeroifnull(F.try_divide(target, "source_size")), F.lit(float(config.max_rate))
    )
    return sources_df.select(
        "source", "source_size", "weight", target.alias("target"), rate.alias("rate")
    )


def _with_weights(
    source_sizes_df: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return source_sizes_df.withColumn(
            "weight", F.coalesce(*weight_exprs, F.lit(0.0))
        )
    round_robin_weight = F.get(
        F.lit([float(weight) for weight in weights]),
        ((F.col("place") - 1) % len(weights)).cast("int"),
    )
    return with_row_number(
        source_sizes_df, [], [F.isnull("source"), "source"]
    ).withColumn("weight", round_robin_weight)


def _solve_words_per_weight(sources_df: DataFrame, budget: float) -> float:
    """Solve for words per unit weight by water-filling, iterating until no additional source reaches its cap.

    Each iteration collects a single row of aggregates.
    """
    words_per_weight = 0.0
    while True:
        is_capped = F.col("cap") <= F.col("weight") * words_per_weight
        # Decimal sums are exact, so the result does not depend on task order.
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("cap")).otherwise(0).cast("decimal(38,9)")),
            F.sum(F.when(~is_capped, F.col("weight")).cast("decimal(38,18)")),
        ).first()
        if (
            not uncapped_weight
            or (
                next_estimate := (budget * total_words - float(capped_words))
                / float(uncapped_weight)
            )
            <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = next_estimate
