"""DuckDB SQL equivalents of the queries in ``serving``, run against views named after the input tables."""

from upswell.queries.jobs_sql import DAILY_RUN, DAY
from upswell.queries.marts_sql import (
    ALL_ALERTS,
    DAILY_SUMMARIES,
    EXTRACTED,
    TRENDING_LANGUAGES_DAILY,
    TRENDING_REPOS_ENRICHED,
)

REPO_ORDER = "-round(trend_score, 9), repo_name, primary_language, license"
LANGUAGE_ORDER = "-round(total_trend_score, 9), primary_language"
ALERT_ORDER = """
list_position(['high', 'medium', 'low'], a.severity), -round(trend_score, 9), a.alert_type, entity, primary_language
"""

READ_TRENDING_REPOS = f"""
SELECT request, row_number() OVER (PARTITION BY request ORDER BY {REPO_ORDER})::INT AS place,
       t.* REPLACE (event_date::VARCHAR AS event_date)
FROM ({TRENDING_REPOS_ENRICHED}) t JOIN (VALUES ('all'), ('Quillet')) r(request) ON request IN ('all', primary_language)
WHERE t.event_date = {DAY} QUALIFY place <= 50
"""

READ_TRENDING_LANGUAGES = f"""
SELECT row_number() OVER (ORDER BY {LANGUAGE_ORDER})::INT AS place, * REPLACE (event_date::VARCHAR AS event_date)
FROM ({TRENDING_LANGUAGES_DAILY}) t WHERE t.event_date = {DAY} QUALIFY place <= 20
"""

READ_REPO_EVENTS = f"""
SELECT request, event_date, created_at, type AS event_type, repo_name, actor_login, payload
FROM ({EXTRACTED})
JOIN (VALUES ('raw', 'thrandle-org/first-steps'), ('staged', 'Ombrisk-Works/lantern.ui'),
             ('busiest', 'quorvex-hub/status-ledger')) calls(request, repo_name) USING (repo_name)
WHERE event_date BETWEEN {DAY} - 14 AND {DAY} AND (request = 'raw' OR actor_login IS NOT NULL)
"""

READ_ALERTS = f"""
SELECT request, row_number() OVER (PARTITION BY request ORDER BY {ALERT_ORDER})::INT AS place,
       a.* REPLACE (event_date::VARCHAR AS event_date), '2025-10-02 02:00:00+00' AS created_at
FROM ({ALL_ALERTS}) a JOIN (VALUES ('all'), ('repo_high'), ('language')) r(request)
  ON request IN ('all', alert_type, alert_type || '_' || severity)
WHERE a.event_date = {DAY} QUALIFY place <= 100
"""

READ_SUMMARY = f"""
SELECT * REPLACE (event_date::VARCHAR AS event_date, created_at || '+00' AS created_at) FROM ({DAILY_RUN})
UNION ALL SELECT '2025-10-02', 'No summary available for this date.', [], [], ''
"""

ANSWER_READ_REQUESTS = f"""
WITH parsed AS (
    SELECT *, if(regexp_full_match(date_text, '[0-9]{{4}}-[0-9][0-9]-[0-9][0-9]'), try_cast(date_text AS DATE), NULL)
                AS event_date,
           CASE WHEN endpoint = 'summary' THEN 5
                WHEN limit_text IS NULL THEN CASE endpoint WHEN 'repos' THEN 50 WHEN 'languages' THEN 20 ELSE 100 END
                WHEN regexp_full_match(limit_text, '[0-9]+') THEN try_cast(limit_text AS INT) END AS wanted
    FROM read_requests
), judged AS (
    SELECT *, CASE WHEN endpoint NOT IN ('repos', 'languages', 'alerts', 'summary') THEN 'bad_endpoint'
                   WHEN event_date IS NULL THEN 'bad_date'
                   WHEN wanted BETWEEN 1 AND if(endpoint = 'alerts', 500, 200) THEN 'ok' ELSE 'bad_limit' END AS status
    FROM parsed
), answers AS (
    SELECT request_id, list(repo_name ORDER BY {REPO_ORDER}) AS names
    FROM judged JOIN ({TRENDING_REPOS_ENRICHED}) USING (event_date)
    WHERE endpoint = 'repos' AND ifnull(language = primary_language, true) GROUP BY ALL
    UNION ALL
    SELECT request_id, list(primary_language ORDER BY {LANGUAGE_ORDER})
    FROM judged JOIN ({TRENDING_LANGUAGES_DAILY}) USING (event_date) WHERE endpoint = 'languages' GROUP BY ALL
    UNION ALL
    SELECT request_id, list(entity ORDER BY {ALERT_ORDER})
    FROM judged j JOIN ({ALL_ALERTS}) a USING (event_date)
    WHERE endpoint = 'alerts' AND ifnull(j.alert_type = a.alert_type, true) AND ifnull(j.severity = a.severity, true)
    GROUP BY ALL
    UNION ALL
    SELECT request_id, top_repos FROM judged JOIN ({DAILY_SUMMARIES}) USING (event_date) WHERE endpoint = 'summary'
)
SELECT request_id, status, if(status = 'ok', ifnull(names[:wanted], []), NULL) AS names
FROM judged LEFT JOIN answers USING (request_id)
"""

EXPORT_DAILY_JSON = f"""
SELECT event_date, ifnull(repos[:50], []) AS repos, ifnull(languages[:20], []) AS languages,
       ifnull(alerts[:100], []) AS alerts, top_score, summary_text
FROM ({DAILY_SUMMARIES})
LEFT JOIN (SELECT event_date, list(repo_name ORDER BY {REPO_ORDER}) AS repos,
                  first(trend_score ORDER BY {REPO_ORDER}) AS top_score
           FROM ({TRENDING_REPOS_ENRICHED}) GROUP BY ALL) USING (event_date)
LEFT JOIN (SELECT event_date, list(primary_language ORDER BY {LANGUAGE_ORDER}) AS languages
           FROM ({TRENDING_LANGUAGES_DAILY}) GROUP BY ALL) USING (event_date)
LEFT JOIN (SELECT event_date, list(entity ORDER BY {ALERT_ORDER}) AS alerts FROM ({ALL_ALERTS}) a GROUP BY ALL)
     USING (event_date)
"""
