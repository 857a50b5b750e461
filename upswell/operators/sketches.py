"""Approximate aggregations using mergeable, bounded-size sketches, for when exact results would shuffle too much data.

Each task aggregates its own rows, so only sketches are shuffled and a hot key costs no more than any other.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upswell.functions.labels import or_unknown
from upswell.operators.activity import REPO_DAY_KEY
from upswell.operators.dimension import deduplicate_languages
from upswell.operators.skew import SkewAwareLookup
from upswell.operators.trends import series_window
from upswell.settings import DEFAULTS, TrendSettings

# HyperLogLog with 2**13 registers: at most 8 KB per sketch, and a standard error of about 1.1%.
SKETCH_PRECISION = 13

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}


def _build_actor_sketch() -> Column:
    # Hash logins first because the sketch ignores empty strings.
    return F.hll_sketch_agg(F.xxhash64("actor_login"), SKETCH_PRECISION)


def estimate_daily_actors(staged: DataFrame) -> DataFrame:
    """Return exact event counts and approximate distinct accounts per repo-day, in one shuffle instead of two."""
    event_count = F.count("*")
    estimate = F.least(F.hll_sketch_estimate(_build_actor_sketch()), event_count)
    return staged.groupBy(*REPO_DAY_KEY).agg(
        event_count.alias("events_total"), estimate.alias("actors_estimate")
    )


def build_language_sketches(staged: DataFrame, languages: DataFrame) -> DataFrame:
    """Return the event count and a HyperLogLog sketch of active accounts per day and language."""
    language_lookup = SkewAwareLookup(deduplicate_languages(languages), "repo_name")
    events = language_lookup.join(staged.select(*REPO_DAY_KEY, "actor_login"), "left")
    per_language = events.groupBy(
        "event_date", or_unknown("primary_language").alias("primary_language")
    )
    return per_language.agg(
        F.count("*").alias("events"), _build_actor_sketch().alias("actor_sketch")
    )


def estimate_language_reach(
    sketches: DataFrame, window_days: int = DEFAULTS.lookback_days
) -> DataFrame:
    """Estimate distinct accounts per language for each day and for the rolling ``window_days`` ending on that day."""
    rolling_sketch = F.hll_union_agg("actor_sketch").over(
        series_window("primary_language").rangeBetween(1 - window_days, 0)
    )
    return sketches.select(
        "event_date",
        "primary_language",
        "events",
        F.hll_sketch_estimate("actor_sketch").alias("actors_today"),
        F.hll_sketch_estimate(rolling_sketch).alias(f"actors_{window_days}d"),
    )


def estimate_activity_quantiles(
    activity: DataFrame,
    settings: TrendSettings = DEFAULTS,
    quantiles: Mapping[str, float] = QUANTILES,
    rank_error: float = 1e-4,
) -> DataFrame:
    """Estimate daily quantiles of events per repo, and count the repos that meet the ``min_events`` threshold."""
    event_count = F.col("events_total")
    daily = activity.groupBy("event_date").agg(
        F.count("*").alias("repos"),
        F.count_if(event_count >= settings.min_events).alias("repos_scored"),
        F.percentile_approx(
            event_count, list(quantiles.values()), round(1 / rank_error)
        ).alias("estimates"),
    )
    exploded = F.explode(F.map_from_arrays(F.lit(list(quantiles)), "estimates")).alias(
        "quantile", "events_estimate"
    )
    return daily.select("*", exploded).select(
        "event_date", "quantile", "repos", "repos_scored", "events_estimate"
    )


def find_heavy_hitters(staged: DataFrame, share: float = 0.01) -> DataFrame:
    """Return all accounts with at least ``share`` of a day's events, and none with less than half that share.

    A frequent-items sketch with n counters has an error of at most 3.5 / n of the day's events. It is sized to keep the
    error below a quarter of ``share``, and the threshold is set halfway between the two bounds.
    """
    threshold = 0.75 * share
    top_k = math.ceil(2 / share)
    num_counters = math.ceil(16 / share)
    daily = staged.groupBy("event_date").agg(
        F.count("*").alias("day_events"),
        F.call_function(
            "approx_top_k", F.col("actor_login"), F.lit(top_k), F.lit(num_counters)
        ).alias("frequent"),
    )
    candidates = daily.select(
        "event_date",
        "day_events",
        F.inline("frequent").alias("actor_login", "events_estimate"),
    )
    heavy_hitters = candidates.filter(
        F.col("events_estimate") >= F.col("day_events") * threshold
    )
    return heavy_hitters.select(
        "event_date", "actor_login", "day_events", "events_estimate"
    )
