"""Detect rings of accounts that inflate trend scores by starring the same repos in lockstep.

Self-joining all accounts that star a repo at about the same time would be quadratic. Two optimisations avoid most of
that work without missing any links.

*Cliques.* Each repo's stars are bucketed into time slots as wide as the maximum gap. A repo's peak is the star count of
its busiest slot. Accounts whose stars on their ``min_repos`` highest-peak repos fall in the same slots are all linked
to each other, as in a star farm. Their links are counted without generating pairs.

*Prefix filtering.* Each account's stars on its ``min_repos - 1`` highest-peak repos (its suffix) are excluded from the
self-join, leaving its prefix. Two linked accounts still match on the lowest-peak repo they share, and suffix stars are
checked only for the resulting candidate pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upswell.functions.labels import matches_measure
from upswell.graphs.components import connected_components
from upswell.operators.ranking import collect_by_rank, top_n_per_group
from upswell.operators.skew import SkewAwareLookup, join_many_to_many, with_row_number
from upswell.scratch import materialize

MIN_REPOS = 3
MAX_GAP_SECONDS = 600

# Number of slot offsets to try per repo. The offset that puts the most pairs of stars in the same slot is used.
_SHIFTS = 4
_BUCKET_KEY = ["repo_name", "slot"]


def star_rings(
    staged: DataFrame,
    min_repos: int = MIN_REPOS,
    max_gap_seconds: int = MAX_GAP_SECONDS,
) -> DataFrame:
    """Return each ring member with its ring's lowest login and size, and its counts of direct links and starred repos.

    Two accounts are linked if their first stars on at least ``min_repos`` repos are at most ``max_gap_seconds`` apart.
    A ring is a connected component of these links.
    """
    accounts, clique_edges = find_lockstep_accounts(
        _first_stars(staged), min_repos, max_gap_seconds * 1_000_000
    )
    joined = SkewAwareLookup(
        connected_components(clique_edges).toDF("clique", "component"), "clique"
    ).join(accounts, "left")
    members = materialize(
        joined.withColumn("component", F.coalesce("component", "clique"))
    )
    rings = members.groupBy("component").agg(
        F.min("actor_login").alias("ring"), F.count("*").alias("ring_size")
    )
    return (
        SkewAwareLookup(rings, "component")
        .join(members)
        .select("actor_login", "ring", "ring_size", "links", "starred_repos")
    )


def ring_accounts(
    staged: DataFrame,
    min_repos: int = MIN_REPOS,
    max_gap_seconds: int = MAX_GAP_SECONDS,
) -> DataFrame:
    """Return the accounts in any ring. Much cheaper than ``star_rings`` because it skips connected components."""
    accounts, _ = find_lockstep_accounts(
        _first_stars(staged), min_repos, max_gap_seconds * 1_000_000
    )
    return accounts.select("actor_login", "links", "starred_repos")


def find_lockstep_accounts(
    stars: DataFrame, min_repos: int, max_gap: int
) -> tuple[DataFrame, DataFrame]:
    """Return the linked accounts and the edges between their cliques.

    ``stars`` must have one row per ``actor_login`` and ``repo_name``, with the star's time in ``at``. Each returned
    account has its ``links`` and ``starred_repos`` counts and its ``clique``. Each edge holds the IDs of two linked
    cliques, ``high`` and ``low``. Individual account-to-account links are never materialized.
    """
    star_counts = stars.groupBy("actor_login").agg(F.count("*").alias("starred_repos"))
    eligible = SkewAwareLookup(
        star_counts.filter(F.col("starred_repos") >= min_repos), "actor_login"
    )
    stars = _assign_time_slots(eligible.join(stars), max_gap)
    accounts = _assign_cliques(stars, min_repos)
    links = _links_between_cliques(stars, accounts, min_repos, max_gap)
    endpoints = links.selectExpr(
        "stack(2, holder, other_clique, other, holder_clique) AS (account, neighbour)"
    )
    external_links = materialize(endpoints.groupBy("account", "neighbour").count())

    external_degrees = external_links.groupBy("account").agg(
        F.sum("count").alias("outside")
    )
    degrees = accounts.join(external_degrees, "account", "left").selectExpr(
        "actor_login",
        "clique_size - 1 + zeroifnull(outside) AS links",
        "starred_repos",
        "clique",
    )
    clique_edges = (
        SkewAwareLookup(accounts.select("account", "clique"), "account")
        .join(external_links)
        .filter("clique > neighbour")
    )
    return (
        degrees.filter("links > 0"),
        clique_edges.selectExpr("clique AS high", "neighbour AS low").distinct(),
    )


def _first_stars(staged: DataFrame) -> DataFrame:
    grouped_stars = staged.filter(matches_measure("stars")).groupBy(
        "actor_login", "repo_name"
    )
    return materialize(
        grouped_stars.agg(F.min(F.unix_micros("created_at")).alias("at"))
    )


def _assign_time_slots(stars: DataFrame, max_gap: int) -> DataFrame:
    """Add each star's time ``slot``, and the star count of its repo's busiest slot as ``crowd``."""
    ticks = stars.withColumn(
        "tick", F.floor(F.col("at").cast("decimal(20)") * _SHIFTS / max(max_gap, 1))
    )
    slot = F.floor((F.col("tick") + F.col("shift")) / _SHIFTS)
    shifted = (
        ticks.groupBy("repo_name", "tick")
        .count()
        .withColumn("shift", F.explode(F.lit([*range(_SHIFTS)])))
    )
    slot_counts = shifted.groupBy("repo_name", "shift", slot).agg(
        F.sum("count").alias("crowd")
    )
    shift_scores = slot_counts.groupBy("repo_name", "shift").agg(
        F.expr("sum(crowd * crowd) AS pairs"), F.max("crowd").alias("crowd")
    )
    best_shifts = shift_scores.groupBy("repo_name").agg(
        F.max(F.struct("pairs", "shift", "crowd")).alias("best")
    )
    with_shift = SkewAwareLookup(
        best_shifts.select("repo_name", "best.shift", "best.crowd"), "repo_name"
    ).join(ticks)
    return materialize(with_shift.select(*stars.columns, "crowd", slot.alias("slot")))


def _assign_cliques(stars: DataFrame, min_repos: int) -> DataFrame:
    """Return each account's clique, suffix stars (``held``) and highest-peak prefix star (``last_shown``).

    Account IDs are assigned in ``last_shown`` order, so a repo in one account's prefix is also in the prefix of every
    higher-ID account that starred it.
    """
    top_stars = top_n_per_group(
        stars, ["actor_login"], [F.desc("crowd"), F.desc("repo_name")], min_repos
    )
    signatures = top_stars.groupBy("actor_login", "starred_repos").agg(
        F.slice(collect_by_rank(F.struct("repo_name", "at")), 1, min_repos - 1).alias(
            "held"
        ),
        F.min(F.struct("crowd", "repo_name")).alias("last_shown"),
        collect_by_rank(F.struct(*_BUCKET_KEY)).alias("cells"),
    )
    numbered = materialize(
        with_row_number(materialize(signatures), [], ["last_shown", "actor_login"])
    )
    cliques = numbered.groupBy("cells").agg(
        F.min("place").alias("clique"), F.count("*").alias("clique_size")
    )
    return materialize(
        SkewAwareLookup(cliques, "cells")
        .join(numbered)
        .withColumnRenamed("place", "account")
        .drop("cells")
    )


def _links_between_cliques(
    stars: DataFrame, accounts: DataFrame, min_repos: int, max_gap: int
) -> DataFrame:
    """Return the linked account pairs (``holder``, ``other``) that span two cliques, with both clique IDs."""
    account_stars = SkewAwareLookup(
        accounts.select("actor_login", "account", "clique", "last_shown"), "actor_login"
    ).join(stars)
    in_prefix = F.struct("crowd", "repo_name") <= F.col("last_shown")
    stars = materialize(
        account_stars.select(
            *_BUCKET_KEY, "at", "account", "clique", in_prefix.alias("shown")
        )
    )
    pair_key = ["holder", "holder_clique", "other", "other_clique"]
    candidates = (
        _join_within_gap(stars.filter("shown"), max_gap)
        .toDF(*pair_key)
        .groupBy(*pair_key)
        .agg(F.count("*").alias("matches"))
    )
    # A shared repo in the lower-ID account's prefix is in both prefixes, so only that account's suffix can add matches.
    suffix_lookup = SkewAwareLookup(
        accounts.selectExpr("account AS holder", "held"), "holder"
    )
    suffix_stars = suffix_lookup.join(candidates).select(
        *pair_key, "matches", F.inline_outer("held").alias("repo_name", "held_at")
    )
    joined = suffix_stars.join(
        stars.selectExpr("account AS other", "repo_name", "at"),
        ["other", "repo_name"],
        "left",
    )
    suffix_matches = F.count_if(F.abs(F.col("at") - F.col("held_at")) <= max_gap)
    totals = joined.groupBy(*pair_key).agg(
        (F.first("matches") + suffix_matches).alias("matches")
    )
    return totals.filter(F.col("matches") >= min_repos)


def _join_within_gap(stars: DataFrame, max_gap: int) -> DataFrame:
    """Pair accounts from different cliques, lower ID first, once per repo that both starred within ``max_gap``.

    Each star is first joined to the other cliques in its own slot and the next, so pairs within a clique are never
    generated.
    """
    member = F.struct("account", "clique")
    earlier = stars.select(
        *_BUCKET_KEY, F.col("at").alias("earlier_at"), member.alias("earlier")
    )
    join_slots = F.explode(F.array("slot", F.col("slot") - 1)).alias("slot")
    later = stars.select(
        "repo_name",
        join_slots,
        "clique",
        F.col("at").alias("later_at"),
        member.alias("later"),
    )
    cliques = later.select(*_BUCKET_KEY, "clique").distinct()
    cross_clique = join_many_to_many(earlier, cliques, _BUCKET_KEY).filter(
        "earlier.clique != clique"
    )
    gap = F.col("later_at") - F.col("earlier_at")
    in_order = (gap > 0) | (F.col("earlier.account") < F.col("later.account"))
    matches = join_many_to_many(later, cross_clique, [*_BUCKET_KEY, "clique"]).filter(
        gap.between(0, max_gap) & in_order
    )
    lower = F.least("earlier", "later")
    higher = F.greatest("earlier", "later")
    return matches.select(lower.account, lower.clique, higher.account, higher.clique)
