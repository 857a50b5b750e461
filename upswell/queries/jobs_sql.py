"""DuckDB reference SQL for the warehouse state produced by ``jobs``, run against views named after the input tables."""

from upswell.queries.marts_sql import (
    ALL_ALERTS,
    DAILY_REPO_ACTIVITY,
    EXTRACTED,
    LANGUAGE_ALERTS,
    REPO_ALERTS,
    REPO_DIM,
    STAGED,
    TRENDING_LANGUAGES_DAILY,
    TRENDING_REPOS_DAILY,
    TRENDING_REPOS_ENRICHED,
    build_summaries_sql,
)

DAY = "DATE '2025-10-01'"
RUN_TIME = "TIMESTAMP '2025-10-02 02:00:00'"

EXTRACT_DAY = f"""
SELECT event_date, created_at, type, repo_name, actor_login, payload FROM ({EXTRACTED}) WHERE event_date = {DAY}
"""

SETUP_TABLES = f"""
SELECT table_name, unnest(names) AS column_name, data_type, data_type = 'date' AS is_partition,
       if(table_name = 'raw_events', (SELECT count(*) FROM ({EXTRACT_DAY})), 0) AS table_rows
FROM (VALUES ('raw_events', 'date', ['event_date']),
             ('raw_events', 'timestamp', ['created_at']),
             ('raw_events', 'string', ['type', 'repo_name', 'actor_login', 'payload']),
             ('alerts_daily', 'date', ['event_date']),
             ('alerts_daily', 'timestamp', ['created_at']),
             ('alerts_daily', 'string', ['alert_type', 'entity', 'severity', 'primary_language']),
             ('alerts_daily', 'double', ['trend_score', 'z_events', 'growth_events_ratio']),
             ('alerts_daily', 'bigint', ['events_today', 'actors_today', 'stars_today']),
             ('daily_summary', 'date', ['event_date']),
             ('daily_summary', 'timestamp', ['created_at']),
             ('daily_summary', 'string', ['summary_text']),
             ('daily_summary', 'array<string>', ['top_repos', 'top_languages'])) t(table_name, data_type, names)
"""

EXTRACT_BACKFILL = f"""
SELECT event_date, count(*) AS raw_rows, count(*) - count(repo_name) AS null_repo_rows,
       count(*) - count(actor_login) AS null_actor_rows, count(DISTINCT repo_name) AS repos,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM ({EXTRACTED}) GROUP BY event_date
"""

REBUILD_MARTS = f"""
SELECT table_name, event_date::VARCHAR AS partition_day, count(*) AS row_count, sum(events)::BIGINT AS events,
       max(score) AS max_score
FROM (SELECT 'stage_events' AS table_name, event_date, 1 AS events, NULL::DOUBLE AS score FROM ({STAGED})
      UNION ALL SELECT 'daily_repo_activity', event_date, events_total, NULL FROM ({DAILY_REPO_ACTIVITY})
      UNION ALL SELECT 'trending_repos_daily', event_date, events_today, trend_score FROM ({TRENDING_REPOS_DAILY})
      UNION ALL SELECT 'trending_repos_enriched', event_date, events_today, trend_score FROM ({TRENDING_REPOS_ENRICHED})
      UNION ALL SELECT 'trending_languages_daily', event_date, events_today_total, total_trend_score
                FROM ({TRENDING_LANGUAGES_DAILY}))
GROUP BY table_name, event_date
UNION ALL SELECT 'repo_dim', 'all', count(*), NULL, NULL FROM ({REPO_DIM})
"""

COMPUTE_DAY = (
    f"SELECT *, {RUN_TIME} AS created_at FROM ({ALL_ALERTS}) WHERE event_date = {DAY}"
)

DAILY_RUN = f"SELECT *, {RUN_TIME} AS created_at FROM ({build_summaries_sql(f'SELECT {DAY} AS event_date')})"

INCREMENTAL_DAY = f"FROM ({TRENDING_REPOS_ENRICHED}) WHERE event_date = {DAY}"

REPLACE_DAY_ALERTS = f"""
SELECT event_date, alert_type, entity, severity, trend_score
FROM (FROM ({ALL_ALERTS}) WHERE event_date NOT IN ({DAY}, {DAY} - 1)
      UNION ALL
      (FROM ({REPO_ALERTS}) WHERE event_date = {DAY} ORDER BY -round(trend_score, 9), entity LIMIT 2)
      UNION ALL
      (SELECT a.* FROM ({LANGUAGE_ALERTS}) a JOIN ({TRENDING_LANGUAGES_DAILY}) USING (event_date, primary_language)
       WHERE event_date = {DAY} ORDER BY -round(total_trend_score, 9), entity LIMIT 1))
"""


def _use_remaining_events(query: str) -> str:
    return query.replace("source_events", "remaining_events")


def _daily_row_count_sql(query: str, name: str) -> str:
    return f"(SELECT event_date, count(*) AS {name} FROM ({query}) GROUP BY event_date)"


ERASE_ACCOUNTS = f"""
WITH remaining_events AS (FROM source_events ANTI JOIN actor_labels ON actor.login = actor_login AND is_bot)
SELECT event_date, at_first - ifnull(extracted, 0) AS erased_rows, ifnull(extracted, 0) AS raw_rows,
       ifnull(staged, 0) AS staged_rows, ifnull(active, 0) AS active_repos, ifnull(trending, 0) AS trending_repos,
       max_score, ifnull(raised, 0) AS alerts
FROM {_daily_row_count_sql(EXTRACTED, "at_first")}
LEFT JOIN {_daily_row_count_sql(_use_remaining_events(EXTRACTED), "extracted")} USING (event_date)
LEFT JOIN {_daily_row_count_sql(_use_remaining_events(STAGED), "staged")} USING (event_date)
LEFT JOIN {_daily_row_count_sql(_use_remaining_events(DAILY_REPO_ACTIVITY), "active")} USING (event_date)
LEFT JOIN {_daily_row_count_sql(_use_remaining_events(ALL_ALERTS), "raised")} USING (event_date)
LEFT JOIN (SELECT event_date, count(*) AS trending, max(trend_score) AS max_score
           FROM ({_use_remaining_events(TRENDING_REPOS_DAILY)}) GROUP BY event_date) USING (event_date)
"""
