"""DuckDB SQL equivalents of the queries in ``reports``, run against views named after the input tables."""

from upswell.queries.marts_sql import (
    DAILY_REPO_ACTIVITY,
    IS_ALERTING,
    ONE_LABEL_PER_REPO,
    REPO_SEVERITY,
    STAGED,
    TRENDING_REPOS_DAILY,
)
from upswell.queries.upkeep_sql import PAYLOAD_OBJECT

LAST_DAY = f"(SELECT max(event_date) FROM ({STAGED}))"

WEEKLY_LEADERBOARD = f"""
SELECT week_start, primary_language,
       row_number() OVER (PARTITION BY week_start, primary_language ORDER BY -round(total_score, 9), repo_name)::INT
       AS place, repo_name, days, events, total_score, best_day
FROM (SELECT date_trunc('week', event_date)::DATE AS week_start, repo_name, count(*) AS days,
             sum(events_today)::BIGINT AS events, sum(trend_score) AS total_score,
             first(event_date ORDER BY -round(trend_score, 9), event_date) AS best_day
      FROM ({TRENDING_REPOS_DAILY}) GROUP BY ALL)
JOIN ({ONE_LABEL_PER_REPO}) USING (repo_name) QUALIFY place <= 10
"""

RANK_MOVERS = f"""
WITH ranked AS (
    SELECT event_date, repo_name,
           row_number() OVER (PARTITION BY event_date ORDER BY -round(trend_score, 9), repo_name)::INT AS place
    FROM ({TRENDING_REPOS_DAILY})
)
SELECT *, CASE WHEN ifnull(previous_place, 51) > 50 THEN 'entered' WHEN ifnull(place, 51) > 50 THEN 'dropped'
               ELSE ['up', 'same', 'down'][sign(place - previous_place) + 2] END AS movement
FROM ranked
FULL JOIN (SELECT event_date + 1 AS event_date, repo_name, place AS previous_place FROM ranked)
     USING (event_date, repo_name)
WHERE (place <= 50 OR previous_place <= 50) AND event_date <= {LAST_DAY}
"""

COLD_START_REPOS = f"""
SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY -actors_today, -events_today, repo_name)::INT AS place
FROM (SELECT t.event_date, t.repo_name, events_today, actors_today, stars_today,
             if(count(a.event_date) = 0, 'new',
                CASE count(*) FILTER (t.event_date - a.event_date <= 14)
                     WHEN 0 THEN 'revived' WHEN 1 THEN 'one_day' ELSE 'flat' END) AS reason,
             max(a.event_date) AS last_active
      FROM ({TRENDING_REPOS_DAILY}) t
      LEFT JOIN ({DAILY_REPO_ACTIVITY}) a ON a.repo_name = t.repo_name AND a.event_date < t.event_date
      WHERE z_events IS NULL GROUP BY ALL)
"""

ALERT_EPISODES = f"""
WITH alerting AS (
    SELECT *, {REPO_SEVERITY} AS severity,
           lag(event_date) OVER (PARTITION BY repo_name ORDER BY event_date) IS DISTINCT FROM event_date - 1 AS starts
    FROM ({TRENDING_REPOS_DAILY}) WHERE {IS_ALERTING}
)
SELECT repo_name, first_day, max(event_date) AS last_day, count(*) AS days, sum(events_today)::BIGINT AS events,
       first(severity ORDER BY list_position(['high', 'medium', 'low'], severity)) AS worst_severity,
       max(trend_score) AS peak_score, first(event_date ORDER BY -round(trend_score, 9), event_date) AS peak_day,
       max(event_date) = {LAST_DAY} AS is_open
FROM (SELECT *, max(event_date) FILTER (starts) OVER (PARTITION BY repo_name ORDER BY event_date) AS first_day
      FROM alerting)
GROUP BY repo_name, first_day
"""

ALERT_FOLLOW_THROUGH = f"""
SELECT severity, count(*) AS repo_days, count(*) FILTER (next_day >= 50) AS busy_next_day,
       count(*) FILTER (busy_days = 3) AS busy_all_three, avg(retention) AS mean_retention,
       median(retention) AS median_retention
FROM (SELECT t.event_date, t.repo_name, if({IS_ALERTING}, {REPO_SEVERITY}, 'none') AS severity,
             max(events_total) FILTER (a.event_date = t.event_date + 1) AS next_day,
             count(*) FILTER (events_total >= 50) AS busy_days,
             ifnull(sum(events_total), 0) / (3 * any_value(events_today)) AS retention
      FROM ({TRENDING_REPOS_DAILY}) t
      LEFT JOIN ({DAILY_REPO_ACTIVITY}) a ON a.repo_name = t.repo_name AND a.event_date - t.event_date BETWEEN 1 AND 3
      WHERE t.event_date + 3 <= {LAST_DAY} GROUP BY ALL)
GROUP BY severity
"""

ALERT_CAUSES = f"""
WITH staged AS ({STAGED}), per_actor AS (
    SELECT event_date, repo_name, actor_login, count(*) AS n FROM staged GROUP BY ALL
)
SELECT event_date, repo_name, events_today, top_actor, most / events_today AS top_actor_share, top_type,
       peak_hour::INT AS peak_hour, peak_hour_events, ifnull(new_actors, 0) AS new_actors
FROM ({TRENDING_REPOS_DAILY})
JOIN (SELECT event_date, repo_name, first(actor_login ORDER BY -n, actor_login) AS top_actor, max(n) AS most
      FROM per_actor GROUP BY ALL) USING (event_date, repo_name)
JOIN (SELECT event_date, repo_name, first(h ORDER BY -n, h) AS peak_hour, max(n) AS peak_hour_events
      FROM (SELECT event_date, repo_name, hour(created_at) AS h, count(*) AS n FROM staged GROUP BY ALL)
      GROUP BY ALL) USING (event_date, repo_name)
LEFT JOIN (SELECT event_date, repo_name, first(event_type ORDER BY -n, event_type) AS top_type
           FROM (SELECT event_date, repo_name, event_type, count(event_type) AS n FROM staged GROUP BY ALL)
           GROUP BY ALL) USING (event_date, repo_name)
LEFT JOIN (SELECT event_date, repo_name, count(*) AS new_actors FROM per_actor p
           WHERE NOT EXISTS (FROM per_actor q WHERE (q.repo_name, q.actor_login) = (p.repo_name, p.actor_login)
                                                AND p.event_date - q.event_date BETWEEN 1 AND 14)
           GROUP BY ALL) USING (event_date, repo_name)
WHERE {IS_ALERTING}
"""

SETTINGS_SWEEP = f"""
WITH activity AS ({DAILY_REPO_ACTIVITY}), scored AS (
    SELECT profile, a.event_date, a.repo_name, ifnull(max_repo_alerts, 50) AS cap,
           ifnull(z_low, 3) AS z_cut, ifnull(growth_low, 3) AS growth_cut,
           any_value(a.events_total) / nullif(stddev(b.events_total), 0) AS growth_events_ratio,
           avg(a.events_total - b.events_total) / nullif(stddev(b.events_total), 0) AS z_events,
           avg(a.actors_unique - b.actors_unique) / nullif(stddev(b.actors_unique), 0) AS z_actors,
           avg(a.stars - b.stars) / nullif(stddev(b.stars), 0) AS z_stars
    FROM settings_profiles JOIN activity a ON a.events_total >= ifnull(min_events, 50)
    LEFT JOIN activity b
           ON b.repo_name = a.repo_name AND a.event_date - b.event_date BETWEEN 1 AND ifnull(lookback_days, 14)
    GROUP BY ALL
), qualified AS (
    SELECT profile, event_date, repo_name, {REPO_SEVERITY} AS severity,
           row_number() OVER (
               PARTITION BY profile, event_date
               ORDER BY -round(0.6 * z_events + 0.3 * ifnull(z_actors, 0) + 0.1 * ifnull(z_stars, 0), 9), repo_name
           ) AS place
    FROM scored WHERE round(z_events, 9) >= z_cut OR round(growth_events_ratio, 9) >= growth_cut
)
SELECT profile, event_date, count(cap) AS scored, count(place) AS qualifying,
       count(*) FILTER (place <= cap AND severity = 'high') AS high_alerts,
       count(*) FILTER (place <= cap AND severity = 'medium') AS medium_alerts,
       count(*) FILTER (place <= cap AND severity = 'low') AS low_alerts,
       arg_min(repo_name, place) FILTER (place <= cap) AS top_repo
FROM (SELECT profile, unnest((SELECT list(DISTINCT event_date) FROM activity)) AS event_date FROM settings_profiles)
LEFT JOIN scored USING (profile, event_date) LEFT JOIN qualified USING (profile, event_date, repo_name)
GROUP BY ALL
"""

ACTIVITY_CUBE = f"""
SELECT translate(lpad(bin(grouping(event_date, language, code)), 3, '0'), '01', 'yn') AS level,
       ifnull(event_date::VARCHAR, '*') AS event_day, ifnull(language, '*') AS primary_language,
       ifnull(code, '*') AS license, count(*) AS events, count(*) FILTER (event_type = 'WatchEvent') AS stars,
       count(DISTINCT repo_name) AS repos, count(DISTINCT actor_login) AS actors
FROM ({STAGED}) JOIN ({ONE_LABEL_PER_REPO}) labels(repo_name, language, code) USING (repo_name)
GROUP BY CUBE (event_date, language, code) HAVING count(*) > 0
"""

LANGUAGE_BYTE_SHARES = f"""
WITH weights AS (
    SELECT repo_name, name, bytes / sum(bytes) OVER (PARTITION BY repo_name) AS weight
    FROM (SELECT repo_name, unnest(language, recursive := true) FROM repo_languages)
    WHERE name IS NOT NULL AND bytes > 0
)
SELECT event_date, ifnull(name, 'Unknown') AS language, count(DISTINCT repo_name) AS repos,
       sum(ifnull(weight, 1) * events_total) AS weighted_events, sum(ifnull(weight, 1) * stars) AS weighted_stars,
       weighted_events / any_value(day_events) AS day_share
FROM (SELECT *, sum(events_total) OVER (PARTITION BY event_date) AS day_events FROM ({DAILY_REPO_ACTIVITY}))
LEFT JOIN weights USING (repo_name) GROUP BY 1, 2
"""

ROLLING_ACTORS = f"""
WITH seen AS (SELECT DISTINCT event_date, repo_name, actor_login FROM ({STAGED}))
SELECT d.event_date, repo_name, count(*) FILTER (s.event_date = d.event_date) AS actors_today,
       count(DISTINCT actor_login) FILTER (d.event_date - s.event_date < 14) AS actors_14d,
       count(DISTINCT actor_login) - count(DISTINCT actor_login) FILTER (s.event_date < d.event_date)
       AS first_time_actors,
       count(DISTINCT actor_login) AS actors_to_date
FROM (SELECT DISTINCT event_date, repo_name FROM seen) d JOIN seen s USING (repo_name)
WHERE s.event_date <= d.event_date GROUP BY ALL
"""

PARSED_PAYLOADS = f"""
SELECT *, said->>'action' AS action, (said->'pull_request'->'merged')::VARCHAR = 'true' AS is_merged,
       if(json_type(said, 'size') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(said->>'size' AS DOUBLE), NULL) AS size,
       if(json_type(said, 'number') LIKE '%INT', try_cast(said->>'number' AS BIGINT), NULL) AS number
FROM (SELECT *, {PAYLOAD_OBJECT} AS said FROM ({STAGED}))
"""

PAYLOAD_ACTIVITY = f"""
SELECT event_date, repo_name,
       ifnull(sum(size) FILTER (event_type = 'PushEvent' AND size BETWEEN 0 AND 1e9 AND size = floor(size)), 0)::BIGINT
       AS commits,
       count(*) FILTER (event_type = 'PullRequestEvent' AND action = 'opened') AS prs_opened,
       count(*) FILTER (event_type = 'PullRequestEvent' AND action = 'closed' AND is_merged) AS prs_merged,
       count(*) FILTER (event_type = 'IssuesEvent' AND action = 'opened') AS issues_opened,
       count(*) FILTER (event_type = 'IssuesEvent' AND action = 'closed') AS issues_closed,
       count(*) - count(said) AS unreadable
FROM ({PARSED_PAYLOADS}) GROUP BY ALL
"""

PULL_REQUEST_CYCLE_TIMES = f"""
WITH steps AS (
    SELECT *, min(created_at) FILTER (action = 'opened') OVER (PARTITION BY repo_name, number) AS opened_at
    FROM ({PARSED_PAYLOADS}) WHERE event_type = 'PullRequestEvent' AND number IS NOT NULL
), outcomes AS (
    SELECT DISTINCT ON (repo_name, number) repo_name, action = 'closed' AS is_closed, is_merged,
           epoch(created_at - opened_at) / 3600 AS hours
    FROM steps WHERE created_at >= opened_at ORDER BY is_closed DESC NULLS LAST, created_at, is_merged DESC NULLS LAST
)
SELECT repo_name, count(*) AS opened, count(*) FILTER (is_closed) AS closed,
       count(*) FILTER (is_closed AND is_merged) AS merged, median(hours) FILTER (is_closed) AS median_hours
FROM outcomes GROUP BY repo_name
"""

NEWCOMER_RETENTION = f"""
SELECT days[1] AS event_date, repo_name, count(*) AS newcomers, count(*) FILTER (days[2] <= days[1] + 7) AS returned,
       returned / newcomers AS retention
FROM (SELECT repo_name, actor_login, list_sort(list(DISTINCT event_date)) AS days FROM ({STAGED}) GROUP BY ALL)
WHERE days[1] + 7 <= {LAST_DAY} GROUP BY days[1], repo_name HAVING count(*) >= 10
"""
