"""Find pairs of repos with largely the same active accounts, such as mirrors, sibling projects and bought audiences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upswell.graphs.network import distinct_edges
from upswell.operators.skew import (
    SkewAwareLookup,
    join_many_to_many,
    salted_join,
    with_row_number,
)
from upswell.scratch import materialize

# A candidate pair needs one extra prefix match for every this many accounts in its smaller audience.
_ACCOUNTS_PER_EXTRA_PREFIX_MATCH = 8


def similar_audiences(
    staged: DataFrame, min_jaccard: float = 0.4, min_audience: int = 5
) -> DataFrame:
    """Return repo pairs with at least ``min_audience`` accounts each and a Jaccard index of at least ``min_jaccard``.

    Candidates come from prefix filtering (Xiao et al., 2008; Wang et al., 2012). Each audience is sorted from its most
    frequent account to its rarest. If two audiences share n accounts, the rarest k of these are at position n - k + 1
    or later in both, so only those positions are joined. There are no false negatives, and each candidate's overlap is
    then counted exactly. Site-wide bots, which would skew MinHash buckets, sort first. They produce pairs only for
    audiences made up largely of such accounts, in which case the output itself is quadratic in the number of such repos.
    """
    edges = distinct_edges(staged)
    audience_sizes = (
        edges.groupBy("repo_name")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_audience)
    )
    actor_degrees = (
        edges.groupBy("actor_login")
        .agg(F.count("*").alias("repos"))
        .filter("repos > 1")
    )
    eligible_edges = SkewAwareLookup(audience_sizes, "repo_name").join(
        SkewAwareLookup(actor_degrees, "actor_login").join(edges)
    )
    ranked = materialize(
        with_row_number(
            eligible_edges, ["repo_name"], [-F.col("repos"), "actor_login"]
        ).drop("repos")
    )
    small, large = (
        ranked.selectExpr(
            "actor_login",
            f"repo_name AS {side}",
            f"size AS {side}_size",
            f"place AS {side}_place",
        )
        for side in ("small", "large")
    )
    candidates = materialize(
        _find_candidate_pairs(small, large, min_jaccard, min_audience)
    )
    small_repo_actors = salted_join(
        small.select("small", "actor_login"), candidates, ["small"]
    )
    shared_actors = small_repo_actors.join(large, ["large", "actor_login"], "left_semi")
    overlaps = shared_actors.groupBy(*candidates.columns).agg(
        F.count("*").alias("shared")
    )
    return overlaps.selectExpr(
        "least(small, large) AS repo_a",
        "greatest(small, large) AS repo_b",
        "shared",
        "shared / (small_size + large_size - shared) AS jaccard",
    ).filter(F.col("jaccard") >= min_jaccard)


def _find_candidate_pairs(
    small: DataFrame, large: DataFrame, min_jaccard: float, min_audience: int
) -> DataFrame:
    """Return the pairs, smaller audience first, with enough prefix matches to possibly reach ``min_jaccard``."""
    small_size = F.col("small_size")
    large_size = F.col("large_size")

    def required_matches(size: Column) -> Column:
        return 1 + F.floor(
            size * min(1 / _ACCOUNTS_PER_EXTRA_PREFIX_MATCH, min_jaccard / 2)
        )

    def min_position(combined_size: Column, size: Column) -> Column:
        min_overlap = F.ceil(combined_size * (min_jaccard / (1 + min_jaccard)) - 1e-6)
        return min_overlap - required_matches(size) + 1

    min_small_size = F.greatest(F.floor(large_size * min_jaccard), F.lit(min_audience))
    small = small.filter(
        F.col("small_place") >= min_position(small_size * 2, small_size)
    )
    large = large.filter(
        F.col("large_place") >= min_position(large_size + min_small_size, large_size)
    )
    matches = join_many_to_many(small, large, ["actor_login"]).filter(
        ((small_size < large_size) | (F.col("small") < F.col("large")))
        & small_size.between(min_small_size, large_size)
        & (
            F.least("small_place", "large_place")
            >= min_position(small_size + large_size, small_size)
        )
    )
    match_counts = matches.groupBy("small", "small_size", "large", "large_size").count()
    return match_counts.filter(F.col("count") >= required_matches(small_size)).drop(
        "count"
    )
