"""DuckDB SQL equivalents of the queries in ``scoring``, run against views named after the input tables."""

from upswell.queries.marts_sql import (
    DAILY_REPO_ACTIVITY,
    STAGED,
    TRENDING_REPOS_DAILY,
    build_activity_sql,
    build_scores_sql,
)

TWO_WEEKS_BEFORE = "ORDER BY event_date RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING"

ZERO_FILLED_ACTIVITY = f"""
WITH activity AS ({DAILY_REPO_ACTIVITY})
SELECT event_date, repo_name, ifnull(events_total, 0) AS events_total, ifnull(actors_unique, 0) AS actors_unique,
       ifnull(stars, 0) AS stars
FROM (SELECT repo_name,
             unnest(generate_series((SELECT min(event_date) FROM activity), max(event_date), INTERVAL 1 DAY))::DATE
             AS event_date
      FROM activity GROUP BY repo_name)
LEFT JOIN activity USING (event_date, repo_name)
"""

ZERO_FILLED_SCORES = f"""
SELECT event_date, repo_name, events_today,
       least(14, event_date - (SELECT min(event_date) FROM ({STAGED}))) AS baseline_days,
       avg_events_prev, std_events_prev, z_events, trend_score
FROM ({build_scores_sql(ZERO_FILLED_ACTIVITY)})
"""

ROBUST_SCORES = f"""
SELECT *, (events_today - median_prev) / nullif(1.4826 * mad_prev, 0) AS robust_z
FROM (SELECT event_date, repo_name, events_total AS events_today, count(*) OVER earlier AS prior_days,
             median(events_total) OVER earlier AS median_prev,
             list_mad(list(events_total::DOUBLE) OVER earlier) AS mad_prev
      FROM ({DAILY_REPO_ACTIVITY}) WINDOW earlier AS (PARTITION BY repo_name {TWO_WEEKS_BEFORE}))
WHERE events_today >= 50
"""

TRAFFIC_ADJUSTED_SCORES = f"""
SELECT *, avg(share) OVER earlier AS avg_share_prev,
       (share - avg_share_prev)
       / if(min(share) OVER earlier < max(share) OVER earlier, stddev(share) OVER earlier, NULL)
       AS z_share
FROM (SELECT event_date, repo_name, events_total AS events_today,
             (sum(events_total) OVER (PARTITION BY event_date))::BIGINT AS day_events,
             events_total / day_events AS share
      FROM ({DAILY_REPO_ACTIVITY}))
WINDOW earlier AS (PARTITION BY repo_name {TWO_WEEKS_BEFORE}) QUALIFY events_today >= 50
"""

DECAYED_BASELINE_SCORES = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY repo_name ORDER BY event_date) AS n FROM ({DAILY_REPO_ACTIVITY})
), before(repo_name, n, m, v) AS (
    SELECT repo_name, 2::BIGINT, events_total::DOUBLE, 0::DOUBLE FROM numbered WHERE n = 1
    UNION ALL
    SELECT repo_name, n + 1, m + 2 / 15 * (events_total - m), 13 / 15 * (v + 2 / 15 * (events_total - m) ** 2)
    FROM before JOIN numbered USING (repo_name, n)
)
SELECT event_date, repo_name, events_total AS events_today, m AS mean_prev, sqrt(v) AS std_prev,
       if(std_prev >= 1e-6, (events_total - m) / std_prev, NULL) AS z_events
FROM numbered LEFT JOIN before USING (repo_name, n) WHERE events_total >= 50
"""

EVENT_TYPE_SCORES = f"""
SELECT *, z IS NOT NULL
          AND row_number() OVER (PARTITION BY event_date, repo_name ORDER BY -round(z, 9), measure) = 1 AS is_leading
FROM (SELECT event_date, repo_name, measure, today, avg(today) OVER earlier AS avg_prev,
             (today - avg_prev) / nullif(stddev(today) OVER earlier, 0) AS z
      FROM ({DAILY_REPO_ACTIVITY}) UNPIVOT (today FOR measure IN (pushes, pull_requests, issues, stars, forks))
      WINDOW earlier AS (PARTITION BY repo_name, measure {TWO_WEEKS_BEFORE}) QUALIFY events_total >= 50)
"""

HOURLY_SPIKES = f"""
SELECT *, count(*) OVER earlier AS prior_hours, avg(events) OVER earlier AS avg_events_prev,
       (events - avg_events_prev) / nullif(stddev(events) OVER earlier, 0) AS z_events,
       (round(z_events, 9) >= 3) IS TRUE AS is_spike
FROM (SELECT date_trunc('hour', created_at) AS hour_start, repo_name, count(*) AS events,
             count(DISTINCT actor_login) AS actors
      FROM ({STAGED}) GROUP BY ALL)
WINDOW earlier AS (PARTITION BY repo_name ORDER BY hour_start
                   RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING)
QUALIFY events >= 10
"""

HUMAN_ACTIVITY = build_activity_sql(f"""
FROM ({STAGED}) ANTI JOIN (FROM actor_labels WHERE is_bot) USING (actor_login) WHERE NOT suffix(actor_login, '[bot]')
""")

SCORES_WITHOUT_BOTS = f"""
SELECT event_date, repo_name, t.events_today, t.trend_score, ifnull(events_total, 0) AS human_events,
       ifnull(actors_unique, 0) AS human_actors, 1 - human_events / t.events_today AS bot_share,
       h.trend_score AS human_score
FROM ({TRENDING_REPOS_DAILY}) t LEFT JOIN ({HUMAN_ACTIVITY}) USING (event_date, repo_name)
LEFT JOIN ({build_scores_sql(HUMAN_ACTIVITY)}) h USING (event_date, repo_name)
"""

SCORES_BY_ID = build_scores_sql(
    build_activity_sql(f"SELECT * REPLACE (repo_id AS repo_name) FROM ({STAGED})")
)

SCORES_ACROSS_RENAMES = f"""
SELECT s.event_date, repo_id, first(n.repo_name ORDER BY last_at DESC, n.repo_name) AS repo_name,
       count(DISTINCT n.repo_name) AS names_seen, events_today, z_events, trend_score
FROM ({SCORES_BY_ID}) s
JOIN (SELECT event_date, repo_id, repo_name, max(created_at) AS last_at FROM ({STAGED}) GROUP BY ALL) n
  ON n.repo_id = s.repo_name AND s.event_date - n.event_date BETWEEN 0 AND 14
GROUP BY ALL
"""

OWNER = "split_part(repo_name, '/', 1)"
SCORES_BY_OWNER = build_scores_sql(
    build_activity_sql(f"SELECT * REPLACE ({OWNER} AS repo_name) FROM ({STAGED})")
)

OWNER_TRENDS = f"""
SELECT event_date, owner, active_repos, events_today, actors_today, stars_today, z_events, trend_score, top_repo
FROM (SELECT * RENAME (repo_name AS owner) FROM ({SCORES_BY_OWNER}))
JOIN (SELECT event_date, {OWNER} AS owner, count(*) AS active_repos,
             first(repo_name ORDER BY -events_total, repo_name) AS top_repo
      FROM ({DAILY_REPO_ACTIVITY}) GROUP BY ALL) USING (event_date, owner)
"""
