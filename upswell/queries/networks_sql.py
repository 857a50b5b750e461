"""Brute-force DuckDB reference SQL for the exact queries in ``networks``, run against views of the input tables."""

from upswell.queries.marts_sql import (
    STAGED,
    TRENDING_REPOS_DAILY,
    build_activity_sql,
    build_scores_sql,
)
from upswell.queries.upkeep_sql import PAYLOAD_OBJECT

STAR_EVENTS = f"FROM ({STAGED}) WHERE event_type = 'WatchEvent'"


def build_actor_overlap_sql(events: str) -> str:
    """Build SQL for the shared account count and Jaccard similarity of each repo pair with an account in common."""
    return f"""
    WITH links AS (
        SELECT *, count(*) OVER (PARTITION BY repo_name) AS size
        FROM (SELECT DISTINCT repo_name, actor_login FROM ({events}))
    )
    SELECT a.repo_name AS repo_a, b.repo_name AS repo_b, least(a.size, b.size) AS smaller, count(*) AS shared,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM links a JOIN links b USING (actor_login) WHERE a.repo_name != b.repo_name
    GROUP BY a.repo_name, b.repo_name, a.size, b.size
    """


RELATED_REPOS = f"""
SELECT repo_a AS repo_name, row_number() OVER (PARTITION BY repo_a ORDER BY -jaccard, -shared, repo_b)::INT AS place,
       repo_b AS related_repo, shared, jaccard
FROM ({build_actor_overlap_sql(STAR_EVENTS)}) WHERE shared >= 2 AND repo_a IN (SELECT t.repo_name FROM ({TRENDING_REPOS_DAILY}) t)
QUALIFY place <= 5
"""

APPROX_SIMILAR_AUDIENCES = f"""
SELECT repo_a, repo_b, shared, jaccard FROM ({build_actor_overlap_sql(STAGED)})
WHERE repo_a < repo_b AND smaller >= 5 AND jaccard >= 0.4
"""

FORK_LINEAGE = f"""
WITH RECURSIVE staged AS ({STAGED}), parents AS (
    SELECT fork AS repo_name, first(parent ORDER BY created_at, parent) AS parent
    FROM (SELECT repo_name AS parent, created_at, {PAYLOAD_OBJECT}->'forkee'->'full_name' AS named, named->>'$' AS fork
          FROM staged WHERE event_type = 'ForkEvent')
    WHERE json_type(named) = 'VARCHAR' AND fork != parent GROUP BY fork
), descent(repo_name, root, depth) AS (
    SELECT repo_name, parent, 1 FROM parents WHERE parent NOT IN (SELECT repo_name FROM parents)
    UNION ALL SELECT p.repo_name, root, depth + 1 FROM descent d JOIN parents p ON p.parent = d.repo_name
), counts AS (SELECT repo_name, count(*) AS n FROM staged GROUP BY ALL)
SELECT p.repo_name, parent, root, depth, ifnull(own.n, 0) AS events,
       (origin.n + sum(ifnull(own.n, 0)) OVER (PARTITION BY root))::BIGINT AS family_events
FROM parents p LEFT JOIN descent USING (repo_name) LEFT JOIN counts own USING (repo_name)
LEFT JOIN counts origin ON origin.repo_name = root
"""

STAR_RINGS = f"""
WITH RECURSIVE stars AS (
    SELECT actor_login, repo_name, min(epoch_us(created_at)) AS micros FROM ({STAR_EVENTS}) GROUP BY ALL
), linked AS (
    SELECT a.actor_login, b.actor_login AS other FROM stars a JOIN stars b USING (repo_name)
    WHERE a.actor_login != b.actor_login AND abs(a.micros - b.micros) <= 600e6 GROUP BY ALL HAVING count(*) >= 3
), reached(actor_login, other) AS (
    FROM linked UNION SELECT r.actor_login, l.other FROM reached r JOIN linked l ON l.actor_login = r.other
)
FROM (SELECT actor_login, min(other) AS ring, count(*) AS ring_size FROM reached GROUP BY ALL)
JOIN (SELECT actor_login, count(*) AS links FROM linked GROUP BY ALL) USING (actor_login)
JOIN (SELECT actor_login, count(*) AS starred_repos FROM stars GROUP BY ALL) USING (actor_login)
"""

FORK_FAMILY_TRENDS = f"""
WITH credited AS (
    SELECT s.*, ifnull(root, repo_name) AS family FROM ({STAGED}) s LEFT JOIN ({FORK_LINEAGE}) USING (repo_name)
), scored AS ({build_scores_sql(build_activity_sql("SELECT * REPLACE (family AS repo_name) FROM credited"))})
SELECT event_date, family, active_repos, events_today, actors_today, stars_today, z_events, trend_score, top_repo
FROM (SELECT * RENAME (repo_name AS family) FROM scored)
JOIN (SELECT event_date, family, count(*) AS active_repos, first(repo_name ORDER BY -n, repo_name) AS top_repo
      FROM (SELECT event_date, family, repo_name, count(*) AS n FROM credited GROUP BY ALL) GROUP BY ALL)
USING (event_date, family)
"""

SCORES_WITHOUT_RINGS = f"""
WITH remaining AS ({build_activity_sql(f"FROM ({STAGED}) ANTI JOIN ({STAR_RINGS}) USING (actor_login)")})
SELECT event_date, repo_name, t.events_today, t.trend_score, ifnull(events_total, 0) AS other_events,
       ifnull(actors_unique, 0) AS other_actors, 1 - other_events / t.events_today AS excluded_share,
       o.trend_score AS other_score
FROM ({TRENDING_REPOS_DAILY}) t LEFT JOIN remaining USING (event_date, repo_name)
LEFT JOIN ({build_scores_sql("FROM remaining")}) o USING (event_date, repo_name)
"""
