"""Exact rolling distinct actor counts and retention per repo, computed without collecting sets of actors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from upswell.operators.activity import REPO_DAY_KEY, last_day
from upswell.operators.trends import series_window
from upswell.settings import DEFAULTS


def compute_activity_gaps(df: DataFrame, key: str, member_col: str) -> DataFrame:
    """Return one row per key, member and day, with days ``since`` the previous activity and ``until`` the next."""
    member_window = Window.partitionBy(key, member_col).orderBy("event_date")
    active_days = df.select(key, member_col, "event_date").distinct()
    return active_days.select(
        key,
        "event_date",
        F.datediff("event_date", F.lag("event_date").over(member_window)).alias(
            "since"
        ),
        F.datediff(F.lead("event_date").over(member_window), "event_date").alias(
            "until"
        ),
    )


def count_rolling_distinct(
    df: DataFrame, key: str, member_col: str, span_days: int
) -> DataFrame:
    """Count distinct values of ``member_col`` per ``key`` for each day with data.

    Returns daily (``today``), trailing ``span_days`` (``in_span``), first-seen (``first_time``) and cumulative
    (``to_date``) counts. A member increments the rolling count when it enters the window and decrements it when its
    last occurrence expires, so the counts can be derived from running sums of daily totals.
    """
    gaps = compute_activity_gaps(df, key, member_col)
    daily = gaps.groupBy(key, "event_date").agg(
        F.count("*").alias("today"),
        F.count_if(F.isnull("since")).alias("first_time"),
        F.count_if(F.isnull("since") | (F.col("since") > span_days)).alias("entering"),
        F.count_if(F.isnull("until") | (F.col("until") > span_days)).alias("leaving"),
    )
    running_window = series_window(key).rangeBetween(Window.unboundedPreceding, 0)
    expired_window = series_window(key).rangeBetween(
        Window.unboundedPreceding, -span_days
    )
    return daily.select(
        "event_date",
        key,
        "today",
        (
            F.sum("entering").over(running_window)
            - F.zeroifnull(F.sum("leaving").over(expired_window))
        ).alias("in_span"),
        "first_time",
        F.sum("first_time").over(running_window).alias("to_date"),
    )


def count_rolling_actors(
    staged: DataFrame, span_days: int = DEFAULTS.lookback_days
) -> DataFrame:
    """Count each repo's daily, trailing ``span_days``, first-time and cumulative distinct actors."""
    return count_rolling_distinct(staged, "repo_name", "actor_login", span_days).toDF(
        "event_date",
        "repo_name",
        "actors_today",
        f"actors_{span_days}d",
        "first_time_actors",
        "actors_to_date",
    )


def compute_newcomer_retention(
    staged: DataFrame, within_days: int = 7, min_newcomers: int = 10
) -> DataFrame:
    """Compute retention over ``within_days`` for each repo-day cohort of at least ``min_newcomers`` new actors.

    Retention distinguishes lasting adoption from a one-off traffic spike. The most recent cohorts are excluded
    because their observation window is incomplete.
    """
    newcomers = compute_activity_gaps(staged, "repo_name", "actor_login").filter(
        "since IS NULL"
    )
    cohorts = newcomers.groupBy(*REPO_DAY_KEY).agg(
        F.count("*").alias("newcomers"),
        F.count_if(F.col("until") <= within_days).alias("returned"),
    )
    is_window_complete = F.date_add("event_date", within_days) <= last_day(staged)
    eligible_cohorts = cohorts.filter(
        is_window_complete & (F.col("newcomers") >= min_newcomers)
    )
    return eligible_cohorts.withColumn(
        "retention", F.col("returned") / F.col("newcomers")
    )
