"""Alternative baselines for daily activity, each addressing one limitation of the standard trend score."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upswell.functions.scores import round_score, sorted_median, z_score
from upswell.operators.activity import REPO_DAY_KEY, first_day
from upswell.operators.trends import (
    filter_min_events,
    select_daily_measures,
    filter_eligible_series,
    lookback_window,
    score_series,
    with_scores,
)
from upswell.settings import COUNTED_EVENT_TYPES, DEFAULTS, SCORE_WEIGHTS, TrendSettings

# Scale factor from median absolute deviation (MAD) to standard deviation, assuming a normal distribution.
MAD_TO_STDDEV = 1.4826


def zero_filled_scores(
    activity: DataFrame, settings: TrendSettings = DEFAULTS
) -> DataFrame:
    """Compute trend scores with inactive days counted as zero in the baseline, back to the table's earliest date.

    No rows are generated for inactive days. The mean and standard deviation are adjusted using their count instead.
    """
    baseline_days = F.least(
        F.datediff("event_date", first_day(activity)), F.lit(settings.lookback_days)
    )
    sparse = score_series(select_daily_measures(activity), settings).withColumn(
        "baseline_days", baseline_days.cast("bigint")
    )
    total_days = F.col("baseline_days")
    active_days = F.col("prior_days")
    active_share = F.try_divide(active_days, total_days)
    zero_filled_stats = {}
    for measure in SCORE_WEIGHTS:
        mean = F.zeroifnull(f"avg_{measure}_prev")
        stddev = F.zeroifnull(f"std_{measure}_prev")
        sum_of_squares = stddev**2 * (active_days - 1) + mean**2 * active_share * (
            total_days - active_days
        )
        zero_filled_stats[f"avg_{measure}_prev"] = mean * active_share
        zero_filled_stats[f"std_{measure}_prev"] = F.sqrt(
            F.try_divide(sum_of_squares, total_days - 1)
        )
    return with_scores(sparse.withColumns(zero_filled_stats)).select(
        *REPO_DAY_KEY,
        "events_today",
        "baseline_days",
        "avg_events_prev",
        "std_events_prev",
        "z_events",
        "trend_score",
    )


def robust_scores(activity: DataFrame, settings: TrendSettings = DEFAULTS) -> DataFrame:
    """Score event counts against the baseline median and MAD, which are robust to a single earlier spike."""
    prior_events = F.collect_list("events_today").over(
        lookback_window(settings.lookback_days)
    )
    scored = filter_min_events(
        filter_eligible_series(
            select_daily_measures(activity), settings.min_events
        ).withColumn("earlier", prior_events),
        settings,
    )
    median = F.col("median_prev")
    abs_deviations = F.transform("earlier", lambda events: F.abs(events - median))
    return (
        scored.withColumn("median_prev", sorted_median(F.sort_array("earlier")))
        .select(
            *REPO_DAY_KEY,
            "events_today",
            F.size("earlier").cast("bigint").alias("prior_days"),
            median,
            sorted_median(F.sort_array(abs_deviations)).alias("mad_prev"),
        )
        .withColumn(
            "robust_z",
            z_score(F.col("events_today"), median, F.col("mad_prev") * MAD_TO_STDDEV),
        )
    )


def traffic_adjusted_scores(
    activity: DataFrame, settings: TrendSettings = DEFAULTS
) -> DataFrame:
    """Score each repo's share of daily events, so that weekends and outages are not mistaken for trends."""
    # Safe to broadcast: one row per calendar day, regardless of data volume.
    day_totals = F.broadcast(
        activity.groupBy("event_date").agg(F.sum("events_total").alias("day_events"))
    )
    shares = activity.join(day_totals, "event_date").selectExpr(
        *REPO_DAY_KEY,
        "events_total AS events_today",
        "day_events",
        "events_total / day_events AS share",
    )
    baseline_window = lookback_window(settings.lookback_days)
    mean = F.avg("share").over(baseline_window)
    stddev = F.stddev_samp("share").over(baseline_window)
    scores = {"avg_share_prev": mean, "z_share": z_score(F.col("share"), mean, stddev)}
    return filter_min_events(
        filter_eligible_series(shares, settings.min_events).withColumns(scores),
        settings,
    )


def decayed_baseline_scores(
    activity: DataFrame,
    settings: TrendSettings = DEFAULTS,
    least_deviation: float = 1e-6,
) -> DataFrame:
    """Score event counts against the exponentially weighted mean (EWMA) and variance of the repo's full history.

    The weights have the same centre of mass as a simple moving average over the lookback. The recurrence is folded
    over each repo's array of active days, whose size is bounded by the number of calendar days.
    """
    alpha = 2 / (settings.lookback_days + 1)
    record_type = (
        "struct<event_date:date,events_today:bigint,mean_prev:double,std_prev:double>"
    )
    state_type = f"struct<mean:double,variance:double,scored:array<{record_type}>>"

    def update_state(state: Column, day: Column) -> Column:
        mean = state["mean"]
        variance = state["variance"]
        events = day["events_total"]
        record = F.struct(day["event_date"], events, mean, F.sqrt(variance)).cast(
            record_type
        )
        delta = events - mean
        return F.struct(
            F.coalesce(mean + alpha * delta, events).alias("mean"),
            F.zeroifnull((1 - alpha) * (variance + alpha * delta * delta)).alias(
                "variance"
            ),
            F.when(
                events >= settings.min_events, F.array_append(state["scored"], record)
            )
            .otherwise(state["scored"])
            .alias("scored"),
        )

    initial_state = F.expr("struct(NULL, NULL, array())").cast(state_type)
    histories = (
        activity.repartition("repo_name")
        .groupBy("repo_name")
        .agg(
            F.collect_list(F.struct("event_date", "events_total")).alias("days"),
            F.max("events_total").alias("peak"),
        )
        .filter(F.col("peak") >= settings.min_events)
    )
    scored = histories.select(
        "repo_name",
        F.inline(
            F.aggregate(F.sort_array("days"), initial_state, update_state)["scored"]
        ),
    )
    stddev = F.when(F.col("std_prev") >= least_deviation, F.col("std_prev"))
    z_events = z_score(F.col("events_today"), F.col("mean_prev"), stddev)
    return scored.select(
        *REPO_DAY_KEY,
        "events_today",
        "mean_prev",
        "std_prev",
        z_events.alias("z_events"),
    )


def event_type_scores(
    activity: DataFrame, settings: TrendSettings = DEFAULTS
) -> DataFrame:
    """Compute a z-score per counted event type for each repo-day meeting ``min_events``, and flag the highest."""
    baseline_window = lookback_window(settings.lookback_days)
    per_type = []
    for measure in sorted(COUNTED_EVENT_TYPES):
        today = F.col(measure)
        mean = F.avg(measure).over(baseline_window)
        z = z_score(today, mean, F.stddev_samp(measure).over(baseline_window)).alias(
            "z"
        )
        per_type.append(
            F.struct(
                F.lit(measure).alias("measure"),
                today.alias("today"),
                mean.alias("avg_prev"),
                z,
            )
        )
    candidates = filter_eligible_series(
        activity, settings.min_events, events="events_total"
    )
    scored = candidates.withColumn("types", F.array(*per_type)).filter(
        F.col("events_total") >= settings.min_events
    )
    z_scores = F.transform("types.z", lambda z: round_score(z))
    max_z_index = F.array_position(z_scores, F.array_max(z_scores)) - 1
    unpivoted = scored.withColumn("leader", max_z_index).select(
        "*", F.posexplode("types").alias("index", "type")
    )
    return unpivoted.selectExpr(
        *REPO_DAY_KEY, "type.*", "index <=> leader AS is_leading"
    )
