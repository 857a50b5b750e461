"""Resolve forks to their root repos."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upswell.operators.payloads import extract_fork_parents
from upswell.operators.regrouped import score_group_trends
from upswell.operators.skew import SkewAwareLookup, choose_join_strategy
from upswell.scratch import materialize, materialize_with_metrics
from upswell.settings import DEFAULTS, TrendSettings


def fork_lineage(staged: DataFrame) -> DataFrame:
    """Return each fork's parent, root repo and depth, with event counts for the fork and its whole fork family."""
    event_counts = materialize(
        staged.groupBy("repo_name").agg(F.count("*").alias("events"))
    )
    forks = (
        find_roots(materialize(extract_fork_parents(staged)))
        .join(event_counts, "repo_name", "left")
        .fillna(0, "events")
    )
    fork_totals = forks.groupBy("root").agg(F.sum("events").alias("fork_events"))
    families = fork_totals.join(
        event_counts.withColumnRenamed("repo_name", "root"), "root"
    )
    family_lookup = SkewAwareLookup(
        families.selectExpr("root", "events + fork_events AS family_events"), "root"
    )
    return family_lookup.join(forks, "left").select(
        "repo_name", "parent", "root", "depth", "events", "family_events"
    )


def family_trends(staged: DataFrame, settings: TrendSettings = DEFAULTS) -> DataFrame:
    """Compute trend scores per fork family: a root repo, named in ``family``, and all its direct and indirect forks."""
    forks = (
        find_roots(materialize(extract_fork_parents(staged)))
        .select("repo_name", "root")
        .dropna()
    )
    events = SkewAwareLookup(forks, "repo_name").join(staged.drop("payload"), "left")
    return score_group_trends(
        events.withColumn("family", F.coalesce("root", "repo_name")), "family", settings
    )


def find_roots(parents: DataFrame) -> DataFrame:
    """Add ``root`` and ``depth``, given one ``parent`` per ``repo_name``. Both are null if the chain reaches a cycle.

    Uses pointer jumping: each iteration replaces an unresolved repo's furthest known ancestor with that ancestor's own.
    This doubles the distance covered, so a chain of a million forks needs twenty iterations. Every iteration resolves
    part of each remaining acyclic chain, so once an iteration resolves nothing, all remaining repos lead into cycles.
    """
    join = choose_join_strategy(parents.sparkSession, parents.count())
    pending = parents.selectExpr(
        "repo_name", "parent", "parent AS ancestor", "1L AS depth", "false AS finished"
    )
    resolved: list[DataFrame] = []
    while True:
        ancestors = reduce(DataFrame.unionByName, resolved, pending).selectExpr(
            "repo_name AS ancestor",
            "ancestor AS further",
            "depth AS further_depth",
            "finished AS reaches_root",
        )
        updated = join(pending, ancestors, ["ancestor"], "left").selectExpr(
            "repo_name",
            "parent",
            "coalesce(further, ancestor) AS ancestor",
            "depth + zeroifnull(further_depth) AS depth",
            "reaches_root IS NOT FALSE AS finished",
        )
        updated, metrics = materialize_with_metrics(
            updated, rows=F.count("*"), finished=F.count_if("finished")
        )
        resolved.append(updated.filter("finished"))
        pending = updated.filter("NOT finished")
        if metrics["finished"] in (0, metrics["rows"]):
            break
    return reduce(DataFrame.unionByName, resolved, pending).selectExpr(
        "repo_name",
        "parent",
        "if(finished, ancestor, NULL) AS root",
        "if(finished, CAST(depth AS INT), NULL) AS depth",
    )
