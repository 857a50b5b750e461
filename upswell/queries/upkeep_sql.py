"""DuckDB SQL equivalents of the queries in ``upkeep``, run against views named after the input tables."""

from upswell.queries.marts_sql import (
    DAILY_REPO_ACTIVITY,
    FLAT_SOURCE,
    PRIMARY_LANGUAGE,
    STAGED,
    TRENDING_REPOS_DAILY,
    build_activity_sql,
)

PAYLOAD_OBJECT = "if(json_valid(payload) AND regexp_matches(payload, '^\\s*[{]'), payload, NULL)::JSON"

DEDUPE_EVENTS = f"""
SELECT event_id, shard, archive_hour, created_at, type, repo_name, actor_login, payload,
       count(*) OVER same AS deliveries, max(archive_hour) OVER same AS last_archive_hour
FROM ({FLAT_SOURCE}) WINDOW same AS (PARTITION BY event_id)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY archive_hour) = 1
"""

LATE_EVENTS = f"""
SELECT DISTINCT ON (event_id) * RENAME (type AS event_type) FROM ({FLAT_SOURCE})
WHERE repo_name || actor_login IS NOT NULL AND regexp_full_match(shard, '[0-9]{{8}}')
  AND try_strptime(shard, '%Y%m%d')::DATE - event_date BETWEEN 1 AND 14
  AND event_id NOT IN (SELECT event_id FROM ({STAGED}))
ORDER BY archive_hour
"""

MERGE_LATE_EVENTS = f"""
SELECT *, if(late_events = events_total, 'insert', 'update') AS action
FROM ({build_activity_sql(f"({STAGED}) UNION ALL ({LATE_EVENTS})")})
JOIN (SELECT event_date, repo_name, count(*) AS late_events FROM ({LATE_EVENTS}) GROUP BY ALL)
USING (event_date, repo_name)
"""

METADATA_STATES = f"""
SELECT repo_name, min(primary_language) AS primary_language, min(license) AS license,
       NULL::TIMESTAMP AS changed_at, NULL::BIGINT AS change_id, true AS present
FROM (SELECT repo_name, {PRIMARY_LANGUAGE} AS primary_language FROM repo_languages UNION ALL BY NAME FROM repo_licenses)
WHERE repo_name IS NOT NULL GROUP BY repo_name
UNION ALL
SELECT repo_name, {PRIMARY_LANGUAGE}, license, make_timestamp(epoch_us(changed_at)), change_id, op != 'delete'
FROM repo_changes
"""

UPSERT_REPO_METADATA = f"""
SELECT repo_name, primary_language, license, changed_at FROM ({METADATA_STATES})
QUALIFY present AND row_number() OVER (PARTITION BY repo_name ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
"""

REPO_METADATA_HISTORY = f"""
WITH decided AS (
    FROM ({METADATA_STATES}) QUALIFY row_number() OVER (PARTITION BY repo_name, changed_at ORDER BY change_id DESC) = 1
), turns AS (
    FROM decided WINDOW in_time AS (PARTITION BY repo_name ORDER BY changed_at NULLS FIRST)
    QUALIFY present IS DISTINCT FROM lag(present) OVER in_time OR license IS DISTINCT FROM lag(license) OVER in_time
         OR primary_language IS DISTINCT FROM lag(primary_language) OVER in_time
)
SELECT repo_name, (sum(present::INT) OVER in_time)::INT AS version, primary_language, license,
       changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to
FROM turns WINDOW in_time AS (PARTITION BY repo_name ORDER BY changed_at NULLS FIRST) QUALIFY present
"""

ENRICH_AS_OF_DAY = f"""
WITH history AS ({REPO_METADATA_HISTORY})
SELECT *, [primary_language, license] != [current_language, current_license] AS relabelled
FROM (SELECT event_date, t.repo_name, trend_score,
             ifnull(past.primary_language, 'Unknown') AS primary_language, ifnull(past.license, 'Unknown') AS license,
             ifnull(now.primary_language, 'Unknown') AS current_language,
             ifnull(now.license, 'Unknown') AS current_license
      FROM ({TRENDING_REPOS_DAILY}) t
      LEFT JOIN history past ON past.repo_name = t.repo_name AND ifnull(past.valid_from, '-infinity') < event_date + 1
                            AND ifnull(past.valid_to, 'infinity') >= event_date + 1
      LEFT JOIN history now ON now.repo_name = t.repo_name AND now.valid_to IS NULL)
"""

SOURCE_QUALITY_REPORT = f"""
SELECT shard, count(*) AS source_rows, count(*) FILTER (fate = 1) AS no_time, count(*) FILTER (fate = 2) AS other_day,
       count(*) FILTER (fate = 3) AS no_repo, count(*) FILTER (fate = 4) AS no_actor,
       count(*) FILTER (fate = 5) AS staged_rows,
       staged_rows - count(DISTINCT event_id) FILTER (fate = 5) AS repeated_rows,
       staged_rows - count(type) FILTER (fate = 5) AS no_type,
       staged_rows - count({PAYLOAD_OBJECT}) FILTER (fate = 5) AS bad_payload
FROM (SELECT *, list_position([created_at IS NULL, strftime(event_date, '%Y%m%d') != shard,
                               repo_name IS NULL, actor_login IS NULL, true], true) AS fate
      FROM ({FLAT_SOURCE}))
GROUP BY shard
"""

ARCHIVE_GAPS = f"""
WITH staged AS ({STAGED}), hours AS (
    SELECT unnest(range(min(event_date), max(event_date) + 1, INTERVAL 1 HOUR)) AS hour_start FROM staged
), counted AS (
    SELECT hour_start, count(created_at) AS events
    FROM hours LEFT JOIN staged ON hour_start = date_trunc('hour', created_at) GROUP BY ALL
)
SELECT *, median(events) OVER (PARTITION BY hour(hour_start)) AS usual_events, 5 * events < usual_events AS is_gap
FROM counted
"""

FOLDED_NAME = "translate(trim(repo_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

METADATA_AUDIT = f"""
SELECT repo_name, events, ifnull(l.n, 0) AS language_rows, ifnull(c.n, 0) AS license_rows,
       ifnull(l.n, 1) * ifnull(c.n, 1) AS dim_rows, ifnull(c.kinds, 0) AS distinct_licenses,
       (l.n IS NULL AND {FOLDED_NAME} IN (SELECT {FOLDED_NAME} FROM repo_languages)
        OR c.n IS NULL AND {FOLDED_NAME} IN (SELECT {FOLDED_NAME} FROM repo_licenses)) IS TRUE AS near_match
FROM (SELECT repo_name, sum(events_total)::BIGINT AS events FROM ({DAILY_REPO_ACTIVITY}) GROUP BY ALL)
LEFT JOIN (SELECT repo_name, count(*) AS n FROM repo_languages GROUP BY ALL) l USING (repo_name)
LEFT JOIN (SELECT repo_name, count(*) AS n, count(DISTINCT license) AS kinds FROM repo_licenses GROUP BY ALL) c
     USING (repo_name)
WHERE language_rows != 1 OR license_rows != 1
"""

PAYLOAD_FIELD_PROFILE = f"""
SELECT event_type, field, count(*) AS events, count(*) / any_value(readable) AS share,
       min(event_date) AS first_day, max(event_date) AS last_day
FROM (SELECT event_type, event_date, readable, unnest(list_distinct(json_keys(said))) AS field
      FROM (SELECT *, count(said) OVER (PARTITION BY event_type) AS readable
            FROM (SELECT *, {PAYLOAD_OBJECT} AS said FROM ({STAGED}) WHERE event_type IS NOT NULL)))
GROUP BY event_type, field
"""

DELIVERY_DELAYS = f"""
SELECT shard,
       CASE WHEN hours IS NULL THEN 'unknown' WHEN hours > 336 THEN 'longer' WHEN hours > 72 THEN '14_days'
            WHEN hours > 24 THEN '3_days' WHEN hours > 6 THEN '1_day' WHEN hours > 0 THEN '6_hours'
            WHEN hours = 0 THEN 'same_hour' ELSE 'early' END AS delay,
       count(*) AS deliveries, count(*) FILTER (strftime(event_date, '%Y%m%d') IS DISTINCT FROM shard) AS not_extracted,
       count(*) / sum(count(*)) OVER (PARTITION BY shard) AS share
FROM (SELECT *, date_diff('hour', created_at, archive_hour) AS hours FROM ({FLAT_SOURCE})) GROUP BY shard, delay
"""

REPO_RENAMES = f"""
WITH daily AS (
    SELECT event_date, repo_id, repo_name AS new_name FROM ({STAGED})
    WHERE repo_id IS NOT NULL AND regexp_matches(trim(repo_name, ' '), './.') GROUP BY event_date, repo_id, repo_name
    QUALIFY row_number() OVER (PARTITION BY event_date, repo_id ORDER BY -count(*), repo_name) = 1
), known AS (SELECT repo_name, min({PRIMARY_LANGUAGE}) AS name FROM repo_languages GROUP BY ALL)
SELECT event_date, repo_id, old_name, new_name, if(later.name IS NULL, earlier.name, NULL) AS lost_language
FROM (SELECT *, lag(new_name) OVER (PARTITION BY repo_id ORDER BY event_date) AS old_name FROM daily)
LEFT JOIN known earlier ON earlier.repo_name = old_name LEFT JOIN known later ON later.repo_name = new_name
WHERE {FOLDED_NAME.replace("repo_name", "old_name")} != {FOLDED_NAME.replace("repo_name", "new_name")}
"""
