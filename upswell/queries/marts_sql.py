"""DuckDB reference SQL for the queries in ``marts``, run against views named after the input tables."""

UTC_CREATED_AT = "make_timestamp(epoch_us(created_at))"

FLAT_SOURCE = f"""
SELECT event_id, shard, make_timestamp(epoch_us(archive_hour)) AS archive_hour,
       {UTC_CREATED_AT}::DATE AS event_date, {UTC_CREATED_AT} AS created_at, type,
       repo.id AS repo_id, repo.name AS repo_name, actor.login AS actor_login, payload
FROM source_events
"""

EXTRACTED = f"FROM ({FLAT_SOURCE}) WHERE strftime(event_date, '%Y%m%d') = shard"

STAGED = f"""
SELECT * RENAME (type AS event_type) FROM ({EXTRACTED}) WHERE repo_name IS NOT NULL AND actor_login IS NOT NULL
"""

EVENT_TYPE_HISTOGRAM = """
SELECT row_number() OVER (ORDER BY count(*) DESC, type NULLS LAST)::INT AS place, type, count(*) AS events
FROM source_events WHERE shard = '20251001' GROUP BY type QUALIFY place <= 50
"""

STAGE_EVENTS = f"SELECT event_date, created_at, event_type, repo_name, actor_login, payload FROM ({STAGED})"


def build_activity_sql(events: str) -> str:
    """Build SQL for daily counts per ``repo_name`` from a staged events subquery."""
    return f"""
    SELECT event_date, repo_name, count(*) AS events_total, count(DISTINCT actor_login) AS actors_unique,
           count(*) FILTER (event_type = 'PushEvent') AS pushes,
           count(*) FILTER (event_type = 'PullRequestEvent') AS pull_requests,
           count(*) FILTER (event_type = 'IssuesEvent') AS issues,
           count(*) FILTER (event_type = 'WatchEvent') AS stars,
           count(*) FILTER (event_type = 'ForkEvent') AS forks
    FROM ({events}) GROUP BY event_date, repo_name
    """


def build_baseline_sql(activity: str) -> str:
    """Build SQL for the trailing 14-day baseline from a daily activity subquery."""
    return f"""
    SELECT event_date, repo_name, events_total AS events_today, actors_unique AS actors_today, stars AS stars_today,
           count(*) OVER earlier AS prior_days,
           avg(events_total) OVER earlier AS avg_events_prev, stddev(events_total) OVER earlier AS std_events_prev,
           avg(actors_unique) OVER earlier AS avg_actors_prev, stddev(actors_unique) OVER earlier AS std_actors_prev,
           avg(stars) OVER earlier AS avg_stars_prev, stddev(stars) OVER earlier AS std_stars_prev
    FROM ({activity})
    WINDOW earlier AS (PARTITION BY repo_name ORDER BY event_date
                       RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
    """


def build_scores_sql(activity: str) -> str:
    """Build SQL that scores repo-days with at least 50 events from a daily activity subquery."""
    metric_columns = "".join(
        f"""avg_{metric}_prev, std_{metric}_prev,
            if(std_{metric}_prev > 0, {metric}_today / std_{metric}_prev, NULL) AS growth_{metric}_ratio,
            if(std_{metric}_prev > 0, ({metric}_today - avg_{metric}_prev) / std_{metric}_prev, NULL) AS z_{metric},"""
        for metric in ("events", "actors", "stars")
    )
    return f"""
    SELECT event_date, repo_name, events_today, actors_today, stars_today, {metric_columns}
           0.6 * ifnull(z_events, 0) + 0.3 * ifnull(z_actors, 0) + 0.1 * ifnull(z_stars, 0) AS trend_score
    FROM ({build_baseline_sql(activity)}) WHERE events_today >= 50
    """


DAILY_REPO_ACTIVITY = build_activity_sql(STAGED)
TRAILING_BASELINE = build_baseline_sql(DAILY_REPO_ACTIVITY)
TRENDING_REPOS_DAILY = build_scores_sql(DAILY_REPO_ACTIVITY)

PRIMARY_LANGUAGE = """
(SELECT first(entry.name ORDER BY entry.bytes DESC NULLS LAST, entry.name NULLS LAST) FROM unnest(language) AS t(entry))
"""

REPO_DIM = f"""
SELECT repo_name, {PRIMARY_LANGUAGE} AS primary_language, ifnull(language, []) AS all_languages, license
FROM (SELECT DISTINCT repo_name FROM ({STAGED}))
LEFT JOIN repo_languages USING (repo_name) LEFT JOIN repo_licenses USING (repo_name)
"""

ONE_LABEL_PER_REPO = f"""
SELECT repo_name, ifnull(min(primary_language), 'Unknown') AS primary_language,
       ifnull(min(license), 'Unknown') AS license
FROM ({REPO_DIM}) GROUP BY repo_name
"""

TRENDING_REPOS_ENRICHED = f"""
SELECT event_date, repo_name, ifnull(primary_language, 'Unknown') AS primary_language,
       ifnull(license, 'Unknown') AS license, events_today, actors_today, stars_today,
       growth_events_ratio, z_events, trend_score
FROM ({TRENDING_REPOS_DAILY}) JOIN ({REPO_DIM}) USING (repo_name)
"""

TRENDING_LANGUAGES_DAILY = f"""
SELECT event_date, primary_language, count(*) AS trending_repos_count,
       sum(events_today)::BIGINT AS events_today_total, sum(actors_today)::BIGINT AS actors_today_total,
       sum(stars_today)::BIGINT AS stars_today_total,
       avg(trend_score) AS avg_trend_score, sum(trend_score) AS total_trend_score,
       list(struct_pack(repo_name, trend_score, events_today, actors_today, stars_today)
            ORDER BY round(trend_score, 9) DESC, repo_name)[:5] AS top_repos
FROM ({TRENDING_REPOS_ENRICHED}) GROUP BY event_date, primary_language
"""

IS_ALERTING = "(round(z_events, 9) >= 3 OR round(growth_events_ratio, 9) >= 3)"

REPO_SEVERITY = """
CASE WHEN round(z_events, 9) >= 6 OR round(growth_events_ratio, 9) >= 10 THEN 'high'
     WHEN round(z_events, 9) >= 4 OR round(growth_events_ratio, 9) >= 5 THEN 'medium' ELSE 'low' END
"""

REPO_ALERTS = f"""
SELECT event_date, 'repo' AS alert_type, repo_name AS entity, {REPO_SEVERITY} AS severity,
       trend_score, z_events, growth_events_ratio, events_today, actors_today, stars_today, primary_language
FROM ({TRENDING_REPOS_ENRICHED}) WHERE {IS_ALERTING}
QUALIFY row_number() OVER (PARTITION BY event_date
                           ORDER BY round(trend_score, 9) DESC, repo_name, primary_language) <= 50
"""

LANGUAGE_ALERTS = f"""
SELECT event_date, 'language' AS alert_type, primary_language AS entity,
       CASE WHEN round(avg_trend_score, 9) >= 6 THEN 'high'
            WHEN round(avg_trend_score, 9) >= 4 THEN 'medium' ELSE 'low' END AS severity,
       avg_trend_score AS trend_score, NULL::DOUBLE AS z_events, NULL::DOUBLE AS growth_events_ratio,
       events_today_total AS events_today, actors_today_total AS actors_today, stars_today_total AS stars_today,
       primary_language
FROM ({TRENDING_LANGUAGES_DAILY})
QUALIFY row_number() OVER (PARTITION BY event_date ORDER BY round(total_trend_score, 9) DESC, primary_language) <= 20
"""

ALL_ALERTS = f"FROM ({REPO_ALERTS}) UNION ALL FROM ({LANGUAGE_ALERTS})"


def build_summaries_sql(days: str) -> str:
    """Build SQL that summarizes each ``event_date`` returned by the ``days`` subquery."""
    return f"""
    SELECT event_date,
           printf('Daily trend summary for %s: Trending repos analyzed: %d. Repo alerts: %d. Language alerts: %d.',
                  event_date::VARCHAR, ifnull(repos, 0), ifnull(repo_alerts, 0),
                  ifnull(language_alerts, 0)) AS summary_text,
           ifnull(best_repos, []) AS top_repos, ifnull(best_languages, []) AS top_languages
    FROM ({days})
    LEFT JOIN (SELECT event_date, count(DISTINCT repo_name) AS repos,
                      list(repo_name ORDER BY round(trend_score, 9) DESC, repo_name)[:5] AS best_repos
               FROM ({TRENDING_REPOS_ENRICHED}) GROUP BY event_date) USING (event_date)
    LEFT JOIN (SELECT event_date,
                      list(primary_language
                           ORDER BY round(total_trend_score, 9) DESC, primary_language)[:5] AS best_languages
               FROM ({TRENDING_LANGUAGES_DAILY}) GROUP BY event_date) USING (event_date)
    LEFT JOIN (SELECT event_date, count(*) FILTER (alert_type = 'repo') AS repo_alerts,
                      count(*) FILTER (alert_type = 'language') AS language_alerts
               FROM ({ALL_ALERTS}) GROUP BY event_date) USING (event_date)
    """


DAILY_SUMMARIES = build_summaries_sql(f"""
SELECT unnest(generate_series(min(event_date), max(event_date) + 1, INTERVAL 1 DAY))::DATE AS event_date FROM ({STAGED})
""")
