"""Score each day against its trailing baseline, and build the marts from those scores.

The windows here are partitioned by repo but run over daily counts, so a partition holds at most one row per day,
regardless of the repo's event volume.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from upswell.functions.labels import or_unknown
from upswell.functions.scores import trend_score, z_score
from upswell.operators.activity import REPO_DAY_KEY
from upswell.operators.dimension import with_metadata
from upswell.operators.ranking import (
    order_by_score_desc,
    collect_by_rank,
    top_n_per_group,
)
from upswell.settings import DEFAULTS, SCORE_WEIGHTS, TrendSettings
from upswell.sources.tables import TRENDING_REPOS_DAILY, TRENDING_REPOS_ENRICHED

# Column names of the scored measures in the activity table and in the marts, respectively.
SCORED_COUNTS = ("events_total", "actors_unique", "stars")
TODAY_COLUMNS = ("events_today", "actors_today", "stars_today")


def series_window(key: str = "repo_name") -> WindowSpec:
    """Return a window per ``key`` ordered by date. Range frames count calendar days, so they account for gaps."""
    return Window.partitionBy(key).orderBy(F.unix_date("event_date").cast("bigint"))


def lookback_window(days: int, key: str = "repo_name") -> WindowSpec:
    """Return a window over the same series from 1 to ``days`` calendar days before the current row."""
    return series_window(key).rangeBetween(-days, -1)


def lookahead_window(days: int) -> WindowSpec:
    """Return a window over the same repo from 1 to ``days`` calendar days after the current row."""
    return series_window().rangeBetween(1, days)


def select_daily_measures(activity: DataFrame) -> DataFrame:
    """Select the three scored measures from the activity table, renamed to their mart column names."""
    return activity.select(*REPO_DAY_KEY, *SCORED_COUNTS).toDF(
        *REPO_DAY_KEY, *TODAY_COLUMNS
    )


def with_next_day_events(series: DataFrame) -> DataFrame:
    """Add ``events_next``: the repo's event count on the next calendar day, or 0 if that day has no row."""
    return series.withColumn(
        "events_next", F.zeroifnull(F.sum("events_today").over(lookahead_window(1)))
    )


def with_baseline(
    series: DataFrame, lookback_days: int, key: str = "repo_name"
) -> DataFrame:
    """Add the number of active days in the lookback, and each measure's mean and sample standard deviation over them.

    ``series`` has one row per ``key`` and day, with the columns in ``TODAY_COLUMNS``. Missing days and null measures
    are excluded from the baseline rather than counted as zero.
    """
    lookback = lookback_window(lookback_days, key)
    statistics = {"prior_days": F.count("events_today").over(lookback)}
    for measure in SCORE_WEIGHTS:
        statistics[f"avg_{measure}_prev"] = F.avg(f"{measure}_today").over(lookback)
        statistics[f"std_{measure}_prev"] = F.stddev_samp(f"{measure}_today").over(
            lookback
        )
    return series.withColumns(statistics)


def with_scores(baseline: DataFrame) -> DataFrame:
    """Add each measure's growth ratio and z-score, and the trend score.

    The growth ratio divides today's count by the baseline's *standard deviation*, not its mean, so it measures the
    day's activity relative to the repo's usual variability.
    """
    scores = {}
    for measure in SCORE_WEIGHTS:
        today_count = F.col(f"{measure}_today")
        stddev = F.col(f"std_{measure}_prev")
        scores[f"growth_{measure}_ratio"] = F.try_divide(today_count, stddev)
        scores[f"z_{measure}"] = z_score(
            today_count, F.col(f"avg_{measure}_prev"), stddev
        )
    scores["trend_score"] = trend_score(
        {measure: scores[f"z_{measure}"] for measure in SCORE_WEIGHTS}
    )
    return baseline.withColumns(scores)


def filter_min_events(df: DataFrame, settings: TrendSettings) -> DataFrame:
    """Keep days with at least ``min_events`` events. Apply after the windows: baselines include low-activity days."""
    return df.filter(F.col("events_today") >= settings.min_events)


def filter_eligible_series(
    series: DataFrame,
    min_events: int,
    key: str = "repo_name",
    events: str = "events_today",
) -> DataFrame:
    """Keep all rows of each series whose ``events`` column reaches ``min_events`` at least once.

    Most repos never reach it, so they need no baselines. This window shares its shuffle with the baseline windows.
    """
    with_peak = series.withColumn("_peak", F.max(events).over(Window.partitionBy(key)))
    return with_peak.filter(F.col("_peak") >= min_events).drop("_peak")


def score_series(
    series: DataFrame, settings: TrendSettings = DEFAULTS, key: str = "repo_name"
) -> DataFrame:
    """Score the days that meet ``min_events`` in any daily series of the three measures, keeping its other columns."""
    baselines = with_baseline(
        filter_eligible_series(series, settings.min_events, key),
        settings.lookback_days,
        key,
    )
    return with_scores(filter_min_events(baselines, settings))


def compute_trailing_baseline(
    activity: DataFrame, settings: TrendSettings = DEFAULTS
) -> DataFrame:
    """Compute the baseline for every repo-day, including those below ``min_events``."""
    return with_baseline(select_daily_measures(activity), settings.lookback_days)


def trending_repos(
    activity: DataFrame, settings: TrendSettings = DEFAULTS
) -> DataFrame:
    """Compute baselines, growth ratios, z-scores and the trend score for every repo-day that meets ``min_events``."""
    return score_series(select_daily_measures(activity), settings).selectExpr(
        *TRENDING_REPOS_DAILY.columns
    )


def enrich(trends: DataFrame, repo_dim: DataFrame) -> DataFrame:
    """Left join scored repo-days to the repo dimension. Repos with multiple dimension rows get one row per match."""
    return _to_enriched_schema(trends.join(repo_dim, "repo_name", "left"))


def enrich_from_snapshots(
    trends: DataFrame, languages: DataFrame, licenses: DataFrame
) -> DataFrame:
    """Return the same rows as ``enrich``, without building the dimension for the many repos that never trend."""
    return _to_enriched_schema(with_metadata(trends, languages, licenses))


def _to_enriched_schema(df: DataFrame) -> DataFrame:
    filled_labels = {
        col_name: or_unknown(col_name) for col_name in ("primary_language", "license")
    }
    return df.withColumns(filled_labels).selectExpr(*TRENDING_REPOS_ENRICHED.columns)


def roll_up(
    scored: DataFrame, category_col: str, settings: TrendSettings = DEFAULTS
) -> DataFrame:
    """Aggregate totals and top repos by day and ``category_col``.

    Totals and top repo lists are computed separately so that both are reduced before their shuffle. This avoids sending
    all rows of a skewed category to a single task.
    """
    group_cols = ["event_date", category_col]
    totals = scored.groupBy(*group_cols).agg(
        F.count("*").alias("trending_repos_count"),
        *[F.sum(measure).alias(f"{measure}_total") for measure in TODAY_COLUMNS],
        F.avg("trend_score").alias("avg_trend_score"),
        F.sum("trend_score").alias("total_trend_score"),
    )
    ranked = top_n_per_group(
        scored,
        group_cols,
        order_by_score_desc("trend_score", "repo_name"),
        settings.top_count,
    )
    top_repos = ranked.groupBy(*group_cols).agg(
        collect_by_rank(F.struct("repo_name", "trend_score", *TODAY_COLUMNS)).alias(
            "top_repos"
        )
    )
    return totals.join(top_repos, group_cols)


def aggregate_trending_languages(
    enriched: DataFrame, settings: TrendSettings = DEFAULTS
) -> DataFrame:
    """Roll up trending repos by day and primary language."""
    return roll_up(enriched, "primary_language", settings)
