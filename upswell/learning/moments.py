"""Models fitted from means and covariances: one aggregation over the data, then small matrix operations."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upswell.functions.scores import z_score
from upswell.operators.activity import REPO_DAY_KEY, last_day
from upswell.operators.trends import (
    select_daily_measures,
    score_series,
    with_next_day_events,
)
from upswell.scratch import materialize
from upswell.settings import COUNTED_EVENT_TYPES, DEFAULTS, SCORE_WEIGHTS, TrendSettings

# The 99.9th percentile of the chi-squared distribution with seven degrees of freedom.
OUTLIER_DISTANCE_THRESHOLD = 24.32

# A correlation matrix with an eigenvalue below this is numerically singular.
_MIN_EIGENVALUE = 1e-11


@dataclass(frozen=True)
class Moments:
    """The sample size, mean vector and sample covariance matrix of a set of features."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[Column]) -> "Moments":
        """Compute the moments of ``features`` in a single aggregation. The features must be non-null."""
        upper = np.triu_indices(len(features))
        cov_exprs = [
            F.covar_samp(features[i], features[j]) for i, j in zip(*upper, strict=True)
        ]
        count, mean, entries = df.agg(
            F.count("*"), F.array(*map(F.avg, features)), F.array(*cov_exprs)
        ).first()
        covariance = np.zeros((len(features), len(features)))
        covariance[upper] = covariance.T[upper] = [entry or 0.0 for entry in entries]
        return cls(count, np.array(mean, dtype=float), covariance)


def is_invertible(covariance: np.ndarray) -> bool:
    """Check that no variable is constant or a linear combination of the others. The check is scale-invariant."""
    stddevs = np.sqrt(np.diag(covariance))
    if not stddevs.all():
        return False
    return bool(
        np.linalg.eigvalsh(covariance / np.outer(stddevs, stddevs))[0] > _MIN_EIGENVALUE
    )


def fit_score_weights(
    activity: DataFrame, settings: TrendSettings = DEFAULTS
) -> DataFrame:
    """Regress next-day lift on the three z-scores and return the least-squares weights alongside the current ones.

    Lift is the z-score of next-day events against today's baseline. Fitted weights are null without a unique solution.
    """
    scored = score_series(
        with_next_day_events(select_daily_measures(activity)), settings
    )
    examples = scored.filter(
        F.isnotnull("z_events") & (F.col("event_date") < last_day(activity))
    )
    current_weights = {
        f"z_{measure}": weight for measure, weight in SCORE_WEIGHTS.items()
    }
    lift = z_score(
        F.col("events_next"), F.col("avg_events_prev"), F.col("std_events_prev")
    )
    moments = Moments.of(examples, [*map(F.zeroifnull, current_weights), lift])
    cov_xx = moments.covariance[:-1, :-1]
    cov_xy = moments.covariance[:-1, -1]
    fitted_weights = [None] * (len(current_weights) + 1)
    if is_invertible(cov_xx):
        slopes = np.linalg.solve(cov_xx, cov_xy)
        fitted_weights = [
            float(moments.mean[-1] - slopes @ moments.mean[:-1]),
            *slopes.tolist(),
        ]
    terms = [
        F.struct(
            F.lit(term).alias("term"),
            F.lit(weight).cast("double").alias("fitted_weight"),
            F.lit(current_weights.get(term, 0.0)).alias("current_weight"),
            F.lit(moments.count).cast("bigint").alias("examples"),
        )
        for term, weight in zip(
            ["intercept", *current_weights], fitted_weights, strict=True
        )
    ]
    return activity.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*terms))
    )


def unusual_activity_mixes(
    activity: DataFrame, settings: TrendSettings = DEFAULTS
) -> DataFrame:
    """Flag outliers among repo-days with at least ``min_events``, by squared Mahalanobis distance on seven log counts.

    The distance is large for unusual mixes, such as many events from one account, and null for a singular covariance.
    """
    active_days = materialize(
        activity.filter(F.col("events_total") >= settings.min_events)
    )
    features = [
        F.log1p(name)
        for name in ("events_total", "actors_unique", *COUNTED_EVENT_TYPES)
    ]
    moments = Moments.of(active_days, features)
    distance = F.lit(None).cast("double")
    if is_invertible(moments.covariance):
        centred = [
            feature - mean
            for feature, mean in zip(features, moments.mean.tolist(), strict=True)
        ]
        whitening = np.linalg.inv(np.linalg.cholesky(moments.covariance)).tolist()
        distance = sum(
            sum(centred[j] * row[j] for j in range(i + 1)) ** 2
            for i, row in enumerate(whitening)
        )
    scored = active_days.select(
        *REPO_DAY_KEY,
        F.col("events_total").alias("events_today"),
        distance.alias("distance"),
    )
    return scored.withColumn(
        "is_unusual",
        F.coalesce(F.col("distance") > OUTLIER_DISTANCE_THRESHOLD, F.lit(False)),
    )
