"""Trend scores for staged events at grains other than day and repo name."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from upswell.functions.labels import matches_measure, owner_of
from upswell.functions.scores import round_score, z_score
from upswell.functions.times import HOUR_SECONDS, period_start
from upswell.operators.activity import (
    REPO_DAY_KEY,
    aggregate_actor_activity,
    count_by_event_type,
)
from upswell.operators.audiences import count_rolling_distinct
from upswell.operators.ranking import first_by, most_frequent
from upswell.operators.skew import SkewAwareLookup
from upswell.operators.trends import (
    TODAY_COLUMNS,
    filter_eligible_series,
    score_series,
    with_baseline,
    with_scores,
)
from upswell.scratch import materialize
from upswell.settings import DEFAULTS, TrendSettings

# Login suffix that identifies a bot account.
BOT_SUFFIX = "[bot]"


def detect_hourly_spikes(
    staged: DataFrame,
    lookback_hours: int = 168,
    min_events: int = 10,
    z_low: float = DEFAULTS.z_low,
) -> DataFrame:
    """Detect intraday spikes by scoring eligible repo-hours against the repo's active hours in the lookback window."""
    hourly = staged.groupBy(
        period_start("created_at", HOUR_SECONDS).alias("hour_start"), "repo_name"
    ).agg(F.count("*").alias("events"), F.count_distinct("actor_login").alias("actors"))
    repo_window = Window.partitionBy("repo_name").orderBy(F.unix_seconds("hour_start"))
    lookback = repo_window.rangeBetween(-lookback_hours * HOUR_SECONDS, -1)
    mean = F.avg("events").over(lookback)
    stddev = F.stddev_samp("events").over(lookback)
    scored = filter_eligible_series(hourly, min_events, events="events").withColumns(
        {
            "prior_hours": F.count("*").over(lookback),
            "avg_events_prev": mean,
            "z_events": z_score(F.col("events"), mean, stddev),
        }
    )
    is_spike = F.coalesce(round_score("z_events") >= z_low, F.lit(False))
    return scored.filter(F.col("events") >= min_events).withColumn("is_spike", is_spike)


def score_without_bots(
    staged: DataFrame, labels: DataFrame, settings: TrendSettings = DEFAULTS
) -> DataFrame:
    """Return each eligible repo-day's trend score with and without bot activity.

    An account is a bot if its login ends with ``BOT_SUFFIX`` or any of its labels has ``is_bot`` set.
    """
    has_bot_suffix = F.col("actor_login").endswith(BOT_SUFFIX)
    scores = score_without_accounts(
        staged, labels.filter("is_bot"), settings, also_excluded=has_bot_suffix
    )
    renames = {
        f"other_{metric}": f"human_{metric}" for metric in ("events", "actors", "score")
    }
    return scores.withColumnsRenamed({**renames, "excluded_share": "bot_share"})


def score_without_accounts(
    staged: DataFrame,
    accounts: DataFrame,
    settings: TrendSettings = DEFAULTS,
    also_excluded: Column | bool = False,
) -> DataFrame:
    """Return each eligible repo-day's trend score with and without the logins in ``accounts``.

    ``other_score`` uses only the remaining accounts for both the day's counts and its baseline, and is null if they
    have too few events to be scored. Both series are computed in a single pass over the events.
    """
    exclusions = SkewAwareLookup(
        accounts.select("actor_login", F.lit(True).alias("listed")).distinct(),
        "actor_login",
    )
    per_actor = exclusions.join(
        aggregate_actor_activity(staged).select(
            *REPO_DAY_KEY, "actor_login", "events_total", "stars"
        ),
        "left",
    )
    is_included = ~(F.isnotnull("listed") | also_excluded)
    measures = {
        "events": F.col("events_total"),
        "actors": F.lit(1),
        "stars": F.col("stars"),
    }
    # The other_* sums are null on days with only excluded accounts, which keeps those days out of their baseline.
    daily = per_actor.groupBy(*REPO_DAY_KEY).agg(
        *[
            F.sum(count).alias(f"{measure}_today")
            for measure, count in measures.items()
        ],
        *[
            F.sum(F.when(is_included, count)).alias(f"other_{measure}")
            for measure, count in measures.items()
        ],
    )
    overall_scores = with_scores(
        with_baseline(
            filter_eligible_series(daily, settings.min_events), settings.lookback_days
        )
    )
    other_series = overall_scores.selectExpr(
        *REPO_DAY_KEY,
        "events_today AS all_events",
        "trend_score AS all_score",
        *[f"other_{measure} AS {measure}_today" for measure in measures],
    )
    other_scores = with_scores(with_baseline(other_series, settings.lookback_days))
    other_events = F.zeroifnull("events_today")
    return other_scores.filter(F.col("all_events") >= settings.min_events).select(
        *REPO_DAY_KEY,
        F.col("all_events").alias("events_today"),
        F.col("all_score").alias("trend_score"),
        other_events.alias("other_events"),
        F.zeroifnull("actors_today").alias("other_actors"),
        (1 - other_events / F.col("all_events")).alias("excluded_share"),
        F.when(other_events >= settings.min_events, F.col("trend_score")).alias(
            "other_score"
        ),
    )


def score_group_trends(
    staged: DataFrame, key: str, settings: TrendSettings = DEFAULTS
) -> DataFrame:
    """Compute daily trend scores for repos grouped by the ``key`` column, with each group's most active repo."""
    day_key = ["event_date", key]
    member_cols = ["repo_name", "actor_login"]
    # Grouping sets count events per repo and per account in one pass. The column outside a row's set is null.
    per_member = staged.groupingSets(
        [[*day_key, member_col] for member_col in member_cols], *day_key, *member_cols
    )
    counts = per_member.agg(
        F.count("*").alias("events"), *count_by_event_type(["stars"])
    )
    is_repo_row = F.isnotnull("repo_name")
    series = counts.groupBy(*day_key).agg(
        F.count("repo_name").alias("active_repos"),
        F.sum(F.when(is_repo_row, F.col("events"))).alias("events_today"),
        F.count("actor_login").alias("actors_today"),
        F.sum(F.when(is_repo_row, F.col("stars"))).alias("stars_today"),
        most_frequent("repo_name", "events").alias("top_repo"),
    )
    scored = score_series(series, settings, key)
    return scored.select(
        *day_key, "active_repos", *TODAY_COLUMNS, "z_events", "trend_score", "top_repo"
    )


def score_owner_trends(
    staged: DataFrame, settings: TrendSettings = DEFAULTS
) -> DataFrame:
    """Compute trend scores per owner (user or organisation) across all of its repos."""
    return score_group_trends(
        staged.withColumn("owner", owner_of("repo_name")), "owner", settings
    )


def score_by_repo_id(
    staged: DataFrame, settings: TrendSettings = DEFAULTS
) -> DataFrame:
    """Compute trend scores per ``repo_id``, preserving the baseline across renames and transfers.

    Each row includes the repo name from the day's latest event, and the number of distinct names seen on that day and
    in its lookback window.
    """
    events = staged.dropna(subset="repo_id")
    day_key = ["event_date", "repo_id"]
    series = events.groupBy(*day_key).agg(
        F.count("*").alias("events_today"),
        F.count_distinct("actor_login").alias("actors_today"),
        F.count_if(matches_measure("stars")).alias("stars_today"),
    )
    names = materialize(
        events.groupBy(*day_key, "repo_name").agg(
            F.max(F.unix_micros("created_at")).alias("last_at")
        )
    )
    latest_names = names.groupBy(*day_key).agg(
        first_by("repo_name", -F.col("last_at"), "repo_name").alias("repo_name")
    )
    name_counts = count_rolling_distinct(
        names, "repo_id", "repo_name", settings.lookback_days + 1
    )
    scored = (
        score_series(series, settings, key="repo_id")
        .join(latest_names, day_key)
        .join(name_counts, day_key)
    )
    return scored.selectExpr(
        *day_key,
        "repo_name",
        "in_span AS names_seen",
        "events_today",
        "z_events",
        "trend_score",
    )
