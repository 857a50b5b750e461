"""Column expressions for trend scores and alert severities."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from upswell.settings import SCORE_WEIGHTS, SEVERITIES

SCORE_DECIMALS = 9


def round_score(score: Column | str) -> Column:
    """Round a score to remove floating-point noise.

    The trailing digits depend on summation order. Rankings and thresholds use the rounded value, so ties and boundary
    values (e.g. a score of exactly 3) are deterministic regardless of partitioning.
    """
    return F.round(score, SCORE_DECIMALS)


def z_score(value: Column, mean: Column, stddev: Column) -> Column:
    """Compute the z-score, returning null if the standard deviation is null or zero."""
    return F.try_divide(value - mean, stddev)


def trend_score(z_scores: Mapping[str, Column]) -> Column:
    """Compute the weighted sum of the event, actor and star z-scores, treating nulls as zero."""
    terms = [
        F.coalesce(z_scores[measure], F.lit(0.0)) * weight
        for measure, weight in SCORE_WEIGHTS.items()
    ]
    return reduce(operator.add, terms)


def meets_any_threshold(thresholds: Mapping[str, float | Column]) -> Column:
    """Check whether any column is at or above its threshold. A null column does not prevent others from matching."""
    return reduce(
        operator.or_,
        [round_score(column) >= threshold for column, threshold in thresholds.items()],
    )


def severity(thresholds_by_severity: Mapping[str, Mapping[str, float]]) -> Column:
    """Return the first severity for which the row meets a threshold, defaulting to the lowest severity."""
    cases = [
        F.when(meets_any_threshold(thresholds), name)
        for name, thresholds in thresholds_by_severity.items()
    ]
    return F.coalesce(*cases, F.lit(SEVERITIES[-1]))


def severity_rank(name: Column) -> Column:
    """Map a severity to its rank: 3 for high, 2 for medium, 1 for low and 0 otherwise."""
    return F.coalesce(
        F.array_position(F.lit(list(reversed(SEVERITIES))), name), F.lit(0)
    )


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2
