"""Find the repos whose stargazers overlap most with those of a trending repo (the subject).

A regular account pairs each subject it starred with only a few other repos, so the join is linear in the number of
stars. A *hub*, an account with very many stars, would make it quadratic. Each repo's hubs are therefore stored as a
bitmap, and a pair's shared hubs are counted by intersecting the two bitmaps.

An initial ranking uses the pairs from non-hub accounts plus a few seed candidates. Its lowest top-N score is a
threshold that any other pair must reach through hubs alone. Most subjects have too few hubs for that. For the rest,
pairs are filtered as they are generated, and only each subject's top pairs are shuffled or stored. The result is exact.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from upswell.functions.labels import matches_measure
from upswell.graphs.network import distinct_edges
from upswell.operators.ranking import top_n_per_group
from upswell.operators.skew import SkewAwareLookup, join_many_to_many, salted_join
from upswell.scratch import materialize, materialize_with_metrics

_SUBJECT_COLUMNS = ["repo_name", "stargazers", "hubs"]
_RELATED_COLUMNS = ["related_repo", "related_stargazers", "related_hubs"]
_AUDIENCE_SIZE_ORDER = ["related_stargazers", "related_repo"]
_WORD_BITS = 64


def related_repos(
    staged: DataFrame,
    subjects: DataFrame,
    size: int = 5,
    min_shared: int = 2,
    hub_stars: int = 100,
    hubs: int = 1024,
) -> DataFrame:
    """Return the top ``size`` repos by Jaccard similarity of stargazers for each ``repo_name`` in ``subjects``.

    The bitmaps hold the top ``hubs`` accounts by star count, among those with more than ``hub_stars`` stars. All other
    accounts go through the regular join, so neither setting changes the result.
    """
    stars = distinct_edges(staged.filter(matches_measure("stars")))
    star_counts = materialize(
        stars.groupBy("actor_login")
        .agg(F.count("*").alias("starred"))
        .filter("starred > 1")
    )
    hub_accounts = (
        star_counts.filter(F.col("starred") > hub_stars)
        .orderBy(F.desc("starred"), "actor_login")
        .limit(hubs)
    )
    hub_ids = hub_accounts.select(
        "actor_login",
        (F.row_number().over(Window.orderBy("actor_login")) - 1).alias("hub"),
    )
    hub_ids, metrics = materialize_with_metrics(hub_ids, hubs=F.count("*"))
    num_words = metrics["hubs"] // _WORD_BITS + 1
    stars = SkewAwareLookup(
        star_counts.join(F.broadcast(hub_ids), "actor_login", "left"), "actor_login"
    ).join(stars, "left")

    profiles = stars.groupBy("repo_name").agg(
        F.count("*").alias("stargazers"), _hub_bitmap(num_words).alias("hubs")
    )
    subject_flags = subjects.select(
        "repo_name", F.lit(True).alias("is_subject")
    ).distinct()
    repos = SkewAwareLookup(
        profiles.filter(F.col("stargazers") >= min_shared).join(
            subject_flags, "repo_name", "left"
        ),
        "repo_name",
    )
    stars = materialize(repos.join(stars.dropna(subset="starred")))

    def rank_pairs(pairs: DataFrame) -> DataFrame:
        overlaps = pairs.groupBy(*_SUBJECT_COLUMNS, *_RELATED_COLUMNS).agg(
            F.sum("ordinary").alias("ordinary")
        )
        scored = _with_jaccard(
            overlaps.filter("repo_name != related_repo"), num_words
        ).filter(F.col("shared") >= min_shared)
        return top_n_per_group(scored, ["repo_name"], _ranking_order(), size)

    non_hub_edges = stars.filter("hub IS NULL")
    hub_edges = stars.filter("hub IS NOT NULL")
    matches = join_many_to_many(
        non_hub_edges.filter("is_subject"),
        _rename_as_related(non_hub_edges, "actor_login"),
        ["actor_login"],
    )
    pairs = _select_pair_columns(matches, ordinary=1)
    if metrics["hubs"]:
        seeds = F.broadcast(
            top_n_per_group(
                _rename_as_related(hub_edges, "hub"),
                ["hub"],
                _AUDIENCE_SIZE_ORDER,
                size + 1,
            )
        )
        initial_top = materialize(
            rank_pairs(
                pairs.unionByName(
                    _select_pair_columns(
                        hub_edges.filter("is_subject").join(seeds, "hub")
                    )
                )
            )
        )
        thresholds = initial_top.filter(F.col("place") == size).selectExpr(
            "repo_name", "jaccard AS bar"
        )
        pairs = initial_top.select(*pairs.columns).unionByName(
            _find_hub_candidates(hub_edges, thresholds, num_words, size, min_shared)
        )
    return rank_pairs(pairs).select(
        "repo_name", "place", "related_repo", "shared", "jaccard"
    )


def _find_hub_candidates(
    hub_stars: DataFrame,
    thresholds: DataFrame,
    num_words: int,
    size: int,
    min_shared: int,
) -> DataFrame:
    """Return the top pairs that reach their subject's threshold through hubs alone, plus one to allow for a self-match.

    Subjects with the same stargazer count, bitmap and threshold are deduplicated before the search. Among repos with
    the same bitmap, only those with the fewest stargazers can rank in the top N.
    """
    signature_cols = ["stargazers", "hubs", "bar"]
    subject_stars = (
        hub_stars.filter("is_subject")
        .join(thresholds, "repo_name", "left")
        .fillna(0.0, "bar")
    )
    # Prefix filter: a match shares at least ``min_overlap`` of the subject's hubs, so skip the first min_overlap - 1.
    min_overlap = F.greatest(
        F.ceil(F.col("bar") * F.col("stargazers") - 1e-6), F.lit(min_shared)
    )
    hub_rank = F.row_number().over(
        Window.partitionBy("repo_name").orderBy(F.desc("starred"), "hub")
    )
    probes = materialize(
        subject_stars.withColumn("place", hub_rank).filter(
            F.col("place") >= min_overlap
        )
    )

    candidates = _rename_as_related(hub_stars, "hub")
    smallest_repos = top_n_per_group(
        candidates, ["hub", "related_hubs"], _AUDIENCE_SIZE_ORDER, size + 1
    ).drop("place")
    matches = join_many_to_many(
        probes.select(*signature_cols, "hub").distinct(), smallest_repos, ["hub"]
    )
    scored = _with_jaccard(matches.withColumn("ordinary", F.lit(0)), num_words)
    qualifying = scored.filter(
        (F.col("shared") >= min_shared) & (F.col("jaccard") >= F.col("bar"))
    )
    # A pair appears once per matching hub, so use a dense rank to give its duplicates the same rank.
    ranked = qualifying.withColumn(
        "place",
        F.dense_rank().over(
            Window.partitionBy(*signature_cols).orderBy(*_ranking_order())
        ),
    )
    top_matches = (
        ranked.filter(F.col("place") <= size + 1)
        .select(*signature_cols, *_RELATED_COLUMNS)
        .distinct()
    )
    return _select_pair_columns(
        salted_join(
            probes.select("repo_name", *signature_cols).distinct(),
            top_matches,
            signature_cols,
        )
    )


def _hub_bitmap(num_words: int) -> Column:
    mask = f"shiftleft(1L, hub % {_WORD_BITS})"
    return F.array(
        *[
            F.expr(f"bit_or(if(hub DIV {_WORD_BITS} = {word}, {mask}, 0))")
            for word in range(num_words)
        ]
    )


def _with_jaccard(pairs: DataFrame, num_words: int) -> DataFrame:
    shared_hubs = [
        F.expr(f"bit_count(hubs[{word}] & related_hubs[{word}])")
        for word in range(num_words)
    ]
    overlaps = pairs.withColumn("shared", sum(shared_hubs, F.col("ordinary")))
    return overlaps.withColumn(
        "jaccard", F.expr("shared / (stargazers + related_stargazers - shared)")
    )


def _ranking_order() -> list[Column]:
    return [F.desc("jaccard"), F.desc("shared"), F.asc("related_repo")]


def _rename_as_related(repos: DataFrame, *extra_cols: str) -> DataFrame:
    return repos.select(*_SUBJECT_COLUMNS, *extra_cols).toDF(
        *_RELATED_COLUMNS, *extra_cols
    )


def _select_pair_columns(matches: DataFrame, ordinary: int = 0) -> DataFrame:
    return matches.select(
        *_SUBJECT_COLUMNS, *_RELATED_COLUMNS, F.lit(ordinary).alias("ordinary")
    )
