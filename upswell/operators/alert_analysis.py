"""Analyze and tune repo alerts: causes, duration, backtests and parameter sweeps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from upswell.functions.scores import (
    meets_any_threshold,
    round_score,
    severity,
    severity_rank,
)
from upswell.functions.times import utc_hour_of_day
from upswell.operators.activity import REPO_DAY_KEY, last_day
from upswell.operators.alerts import is_alerting
from upswell.operators.ranking import (
    order_by_score_desc,
    first_by,
    most_frequent,
    top_n_per_group,
)
from upswell.operators.skew import SkewAwareLookup, exact_median
from upswell.operators.trends import (
    select_daily_measures,
    filter_eligible_series,
    lookahead_window,
    score_series,
    series_window,
    trending_repos,
    with_baseline,
    with_next_day_events,
    with_scores,
)
from upswell.scratch import materialize
from upswell.settings import (
    DEFAULTS,
    REPO_SEVERITY_THRESHOLDS,
    SEVERITIES,
    TrendSettings,
)

_FOLLOW_UP_DAYS = 3
_PROFILE_SETTINGS = (
    "lookback_days",
    "min_events",
    "z_low",
    "growth_low",
    "max_repo_alerts",
)


def build_alert_episodes(
    activity: DataFrame, settings: TrendSettings = DEFAULTS
) -> DataFrame:
    """Group each repo's consecutive alert days into episodes so that a sustained trend is reported once."""
    alert_days = trending_repos(activity, settings).filter(is_alerting(settings))
    # Gaps and islands: the date minus the row number is constant within a run of consecutive days.
    runs = alert_days.withColumns(
        {
            "run": F.unix_date("event_date") - F.row_number().over(series_window()),
            "severity": severity(REPO_SEVERITY_THRESHOLDS),
        }
    )
    episodes = runs.groupBy("repo_name", "run").agg(
        F.min("event_date").alias("first_day"),
        F.max("event_date").alias("last_day"),
        F.count("*").alias("days"),
        F.sum("events_today").alias("events"),
        F.max_by("severity", severity_rank(F.col("severity"))).alias("worst_severity"),
        F.max("trend_score").alias("peak_score"),
        first_by("event_date", -round_score("trend_score"), "event_date").alias(
            "peak_day"
        ),
    )
    return episodes.drop("run").withColumn(
        "is_open", F.col("last_day") == last_day(activity)
    )


def backtest_alerts(
    activity: DataFrame, settings: TrendSettings = DEFAULTS
) -> DataFrame:
    """Backtest the alert rules by measuring three-day activity retention after each scored day, per severity."""
    follow_up_window = lookahead_window(_FOLLOW_UP_DAYS)
    events = F.col("events_today")
    series = with_next_day_events(select_daily_measures(activity)).withColumns(
        {
            "busy_days": F.count_if(events >= settings.min_events).over(
                follow_up_window
            ),
            "retention": F.zeroifnull(F.sum(events).over(follow_up_window))
            / (events * _FOLLOW_UP_DAYS),
        }
    )
    fully_observed = score_series(series, settings).filter(
        F.date_add("event_date", _FOLLOW_UP_DAYS) <= last_day(activity)
    )
    severity_label = F.when(
        is_alerting(settings), severity(REPO_SEVERITY_THRESHOLDS)
    ).otherwise("none")
    outcomes = materialize(
        fully_observed.select(
            severity_label.alias("severity"), "events_next", "busy_days", "retention"
        )
    )
    totals = outcomes.groupBy("severity").agg(
        F.count("*").alias("repo_days"),
        F.count_if(F.col("events_next") >= settings.min_events).alias("busy_next_day"),
        F.count_if(F.col("busy_days") == _FOLLOW_UP_DAYS).alias("busy_all_three"),
        F.avg("retention").alias("mean_retention"),
    )
    return totals.join(
        exact_median(outcomes, ["severity"], "retention", "median_retention"),
        "severity",
    )


def explain_alerts(
    trends: DataFrame, staged_events: DataFrame, settings: TrendSettings = DEFAULTS
) -> DataFrame:
    """Return the top actor, top event type, peak hour and new actor count for each alerting repo-day."""
    days_back = F.explode(F.sequence(F.lit(0), F.lit(settings.lookback_days))).alias(
        "back"
    )
    relevant_days = (
        trends.filter(is_alerting(settings))
        .select(*REPO_DAY_KEY, days_back)
        .groupBy(F.date_sub("event_date", "back").alias("event_date"), "repo_name")
        .agg((F.min("back") == 0).alias("alerts"))
    )
    dimensions = ["actor_login", "event_type", "hour"]
    events = staged_events.withColumn("hour", utc_hour_of_day("created_at")).select(
        *REPO_DAY_KEY, *dimensions
    )
    group_keys = [*REPO_DAY_KEY, "alerts"]
    # Each aggregated row is grouped by exactly one dimension; the other two are null.
    dimension_counts = (
        SkewAwareLookup(relevant_days, *REPO_DAY_KEY)
        .join(events)
        .groupingSets(
            [[*group_keys, dimension] for dimension in dimensions],
            *group_keys,
            *dimensions,
        )
        .agg(F.count("*").alias("events"))
        .filter("alerts OR actor_login IS NOT NULL")
    )
    history_window = Window.partitionBy("repo_name", *dimensions).orderBy("event_date")
    days_since_last_seen = F.datediff(
        "event_date", F.lag("event_date").over(history_window)
    )
    alert_days = dimension_counts.withColumn(
        "is_new", F.coalesce(days_since_last_seen > settings.lookback_days, F.lit(True))
    ).filter("alerts")
    actor_events, hourly_events = (
        F.when(F.isnotnull(dimension), F.col("events"))
        for dimension in ("actor_login", "hour")
    )
    return alert_days.groupBy(*REPO_DAY_KEY).agg(
        F.sum(actor_events).alias("events_today"),
        most_frequent("actor_login", "events").alias("top_actor"),
        (F.max(actor_events) / F.sum(actor_events)).alias("top_actor_share"),
        most_frequent("event_type", "events").alias("top_type"),
        most_frequent("hour", "events").alias("peak_hour"),
        F.max(hourly_events).alias("peak_hour_events"),
        F.count_if(F.col("is_new") & F.isnotnull("actor_login")).alias("new_actors"),
    )


def sweep_settings(
    activity: DataFrame, profiles: DataFrame, defaults: TrendSettings = DEFAULTS
) -> DataFrame:
    """Count the repo alerts each settings profile would have raised per day. Null settings use ``defaults``."""
    setting_columns = [
        F.coalesce(name, F.lit(getattr(defaults, name))).alias(name)
        for name in _PROFILE_SETTINGS
    ]
    # Lookbacks under one day are equivalent to one day: neither yields a standard deviation.
    profiles = profiles.select("profile", *setting_columns).withColumn(
        "lookback_days", F.greatest("lookback_days", F.lit(1))
    )
    profile_lookup = SkewAwareLookup(profiles, "lookback_days")
    lookbacks, lowest_min_events, max_alert_limit = profiles.agg(
        F.collect_set("lookback_days"),
        F.zeroifnull(F.min("min_events")),
        F.zeroifnull(F.max("max_repo_alerts")),
    ).first()
    series = filter_eligible_series(select_daily_measures(activity), lowest_min_events)
    scored = profile_lookup.join(
        _score_per_lookback(series, lookbacks or [defaults.lookback_days])
    )
    scored = materialize(
        scored.filter("events_today >= min_events").select(
            "profile",
            *REPO_DAY_KEY,
            "trend_score",
            "max_repo_alerts",
            meets_any_threshold(
                {"z_events": F.col("z_low"), "growth_events_ratio": F.col("growth_low")}
            ).alias("qualifies"),
            severity(REPO_SEVERITY_THRESHOLDS).alias("severity"),
        )
    )
    group_keys = ["profile", "event_date"]
    counts = scored.groupBy(*group_keys).agg(
        F.count("*").alias("scored"), F.count_if("qualifies").alias("qualifying")
    )
    alert_summary = (
        top_n_per_group(
            scored.filter("qualifies"),
            group_keys,
            order_by_score_desc("trend_score", "repo_name"),
            max_alert_limit,
        )
        .filter("place <= max_repo_alerts")
        .groupBy(*group_keys)
        .agg(
            *[
                F.count_if(F.col("severity") == name).alias(f"{name}_alerts")
                for name in SEVERITIES
            ],
            F.min_by("repo_name", "place").alias("top_repo"),
        )
    )
    active_days = activity.agg(F.collect_set("event_date")).scalar()
    profile_dates = profiles.withColumn("days", active_days).select(
        "profile", F.explode("days").alias("event_date")
    )
    return (
        profile_dates.join(counts, group_keys, "left")
        .join(alert_summary, group_keys, "left")
        .fillna(0)
    )


def _score_per_lookback(series: DataFrame, lookbacks: list[int]) -> DataFrame:
    """Score each repo-day once per lookback. All windows share a single shuffle and sort."""
    for days in lookbacks:
        scores = F.struct(
            F.lit(days).alias("lookback_days"),
            "z_events",
            "growth_events_ratio",
            "trend_score",
        )
        series = with_scores(with_baseline(series, days)).select(
            *series.columns, scores.alias(f"over_{days}")
        )
    return series.select(
        *REPO_DAY_KEY,
        "events_today",
        F.inline(F.array(*[f"over_{days}" for days in lookbacks])),
    )
