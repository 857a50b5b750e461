"""Test graph algorithms against brute-force results on small graphs with hubs, dense clusters, long chains and cycles."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise, product
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import at, day, make_event, make_df, make_staged_df
from tests.compare import assert_rows, collect_rows
from upswell import scratch
from upswell.graphs import communities
from upswell.graphs.communities import find_communities, trending_communities
from upswell.graphs.components import connected_components
from upswell.graphs.forks import find_roots
from upswell.graphs.influence import repo_influence
from upswell.graphs.network import AudienceNetwork
from upswell.graphs.related import related_repos
from upswell.graphs.similar import similar_audiences
from upswell.graphs.star_rings import find_lockstep_accounts, ring_accounts, star_rings
from upswell.operators.trends import TODAY_COLUMNS


def make_stars_df(spark, audiences):
    rows = [
        make_event(at(1), repo, actor, "WatchEvent")
        for repo, actors in audiences.items()
        for actor in sorted(actors)
    ]
    return make_staged_df(spark, rows + rows[::5])


def overlap(audiences, repo_a, repo_b):
    shared_count = len(audiences[repo_a] & audiences[repo_b])
    return shared_count, shared_count / len(audiences[repo_a] | audiences[repo_b])


@pytest.fixture(scope="module")
def audiences():
    """Map repos to overlapping actor sets of varying size, including four high-degree hub accounts."""
    rng = Random(3)
    repo_actors = {"alone": {"hermit"}, "user1": {"user1", ""}, "": {"", "user1"}}
    for i in range(60):
        actor_pool = range(i // 6 * 8, i // 6 * 8 + 30)
        repo_actors[f"repo{i}"] = {
            f"user{n}"
            for n in rng.sample(actor_pool, rng.choice([0, 1, 2, 4, 8, 16, 24]))
        }
        repo_actors[f"repo{i}"].update(
            rng.sample(["hub0", "hub1", "hub2", "hub3"], rng.randint(1, 4))
        )
    return {**repo_actors, "mirror": max(repo_actors.values(), key=len) | {"copyist"}}


def brute_force_related_repos(audiences, target_repos):
    for repo in target_repos:
        candidates = [
            (other, *overlap(audiences, repo, other))
            for other in audiences
            if other != repo
        ]
        ranked = sorted(
            [row for row in candidates if row[1] >= 2],
            key=lambda row: (-row[2], -row[1], row[0]),
        )
        yield from ((repo, rank, *row) for rank, row in enumerate(ranked[:5], start=1))


@pytest.mark.parametrize(
    ("hub_stars", "hubs"), [(1, 1024), (1, 3), (12, 1024), (1000, 1024)]
)
def test_related_repos_match_brute_force_across_hub_settings(
    spark, audiences, hub_stars, hubs
):
    target_repos = list(audiences)[::2]
    targets_df = make_df(
        spark, "repo_name string", [(name,) for name in target_repos * 2]
    )
    related_df = related_repos(
        make_stars_df(spark, audiences), targets_df, hub_stars=hub_stars, hubs=hubs
    )
    assert_rows(related_df, brute_force_related_repos(audiences, target_repos))


@pytest.mark.parametrize("threshold", [0.2, 0.4, 0.75])
def test_similar_audiences_returns_all_pairs_meeting_jaccard_threshold(
    spark, audiences, threshold
):
    eligible_repos = sorted(
        repo for repo, actors in audiences.items() if len(actors) >= 5
    )
    pairs = [
        (*pair, *overlap(audiences, *pair)) for pair in combinations(eligible_repos, 2)
    ]
    expected = [pair for pair in pairs if pair[3] >= threshold]
    assert expected
    assert_rows(similar_audiences(make_stars_df(spark, audiences), threshold), expected)


def test_influence_matches_exact_pagerank_within_tolerance(cramped_spark, audiences):
    actors = sorted(set().union(*audiences.values()))
    adjacency = np.array(
        [[actor in audience for actor in actors] for audience in audiences.values()],
        dtype=float,
    )
    transition = (adjacency / adjacency.sum(axis=1, keepdims=True)) @ (
        adjacency / adjacency.sum(axis=0)
    ).T
    expected = np.linalg.solve(
        np.eye(len(adjacency)) - 0.85 * transition.T, np.full(len(adjacency), 0.15)
    )
    actual = dict(
        collect_rows(
            repo_influence(make_stars_df(cramped_spark, audiences)),
            "repo_name",
            "influence",
        )
    )
    assert actual == pytest.approx(
        dict(zip(audiences, expected, strict=True)), rel=0.01
    )
    assert actual["alone"] == pytest.approx(1)
    assert sum(actual.values()) == pytest.approx(len(audiences))


def test_send_emits_one_message_per_edge_even_after_cache_is_cleared(
    cramped_spark, audiences
):
    with AudienceNetwork(make_stars_df(cramped_spark, audiences)) as network:
        assert network.send(network.repos, "repo").count() == network.link_count
        cramped_spark.catalog.clearCache()
        assert network.send(network.repos, "repo").count() == network.link_count


def test_communities_match_account_groups_despite_site_wide_bot(spark):
    rng = Random(5)
    audiences = {
        f"{group}/{i}": {"bot", *[f"{group}{n}" for n in rng.sample(range(15), 8)]}
        for group, i in product("abcdef", range(8))
    }
    members_df = find_communities(
        make_stars_df(spark, {**audiences, "z/alone": {"hermit"}})
    )
    actual = set(
        collect_rows(
            members_df.selectExpr("left(repo_name, 1)", "community", "community_repos")
        )
    )
    assert sorted((group, name[0], size) for group, name, size in actual) == [
        *[(group, group, 8) for group in "abcdef"],
        ("z", "z", 1),
    ]
    trends_df = make_df(
        spark,
        "repo_name string, trend_score double",
        [("a/0", 1.0), ("a/1", 2.0), ("z/alone", 4.0)],
    )
    trends_df = trends_df.withColumns(
        {"event_date": F.lit(day(1)), **dict.fromkeys(TODAY_COLUMNS, F.lit(1))}
    )
    assert_rows(
        trending_communities(trends_df, members_df).select(
            "community_repos", "total_trend_score", "top_repos.repo_name"
        ),
        [(8, 3.0, ["a/1", "a/0"]), (1, 4.0, ["z/alone"])],
    )


def test_find_communities_keeps_best_iteration_and_raises_if_not_converged(
    spark, audiences
):
    def degrade_after_first_iteration(*args):
        labels_df, modularity = original_adopt(*args)
        return (
            (labels_df.withColumn("label", F.lit(0)), 0.0)
            if mock_adopt.call_count > 2
            else (labels_df, modularity)
        )

    original_adopt = communities._adopt_labels
    staged_df = make_stars_df(spark, audiences)
    with patch.object(
        communities, "_adopt_labels", side_effect=degrade_after_first_iteration
    ) as mock_adopt:
        assert max(collect_rows(find_communities(staged_df), "community_repos")) < (30,)
    with pytest.raises(RuntimeError, match="not settled"):
        find_communities(staged_df, max_sweeps=1)


def test_connected_components_of_long_chain_star_and_clique(spark):
    chain = Random(1).sample(range(40), 40)
    leaves = range(100, 130)
    clique = range(200, 205)
    edges = [
        *pairwise(chain),
        *[(leaf, 130) for leaf in leaves],
        *combinations(clique, 2),
    ]
    components_df = connected_components(
        make_df(spark, "high int, low int", [(max(edge), min(edge)) for edge in edges])
    )
    assert_rows(
        components_df,
        [(node, node // 100 * 100) for node in [*chain, *leaves, 130, *clique]],
    )


def test_find_roots_handles_deep_chains_and_cycles(spark):
    chain = [(f"fork{depth}", f"fork{depth - 1}") for depth in range(1, 71)]
    cyclic = [("a", "b"), ("b", "c"), ("c", "a"), ("tail", "a")]
    resolved = [(*edge, "fork0", depth) for depth, edge in enumerate(chain, start=1)]
    unresolved = [(*edge, None, None) for edge in cyclic]
    assert_rows(
        find_roots(make_df(spark, "repo_name string, parent string", chain + cyclic)),
        resolved + unresolved,
    )


@pytest.mark.parametrize("min_repos", [1, 2, 3])
def test_deferring_hot_repos_preserves_all_lockstep_edges(spark, min_repos):
    rng = Random(min_repos)
    star_times = defaultdict(dict)
    for actor, repo in product(range(40), range(7)):
        if rng.random() < 0.9 - repo / 10:
            star_times[f"user{actor}"][f"repo{repo}"] = rng.randrange(
                -15, 15 + 5 * repo
            )

    def count_matches(a, b):
        return sum(
            abs(star_times[a][repo] - star_times[b][repo]) <= 10
            for repo in star_times[a].keys() & star_times[b]
        )

    rows = [
        (actor, repo, ts)
        for actor, starred in star_times.items()
        for repo, ts in starred.items()
    ]
    accounts_df, clique_edges_df = find_lockstep_accounts(
        make_df(spark, "actor_login string, repo_name string, at bigint", rows),
        min_repos,
        10,
    )
    edges = [
        pair
        for pair in combinations(star_times, 2)
        if count_matches(*pair) >= min_repos
    ]
    assert_rows(
        accounts_df.select("actor_login", "links"), Counter(sum(edges, ())).items()
    )
    clique = dict(collect_rows(accounts_df, "actor_login", "clique"))
    assert all(
        count_matches(*pair) >= min_repos
        for pair in combinations(clique, 2)
        if clique[pair[0]] == clique[pair[1]]
    )
    endpoint_cliques = [
        sorted({clique[src], clique[dst]}, reverse=True) for src, dst in edges
    ]
    assert_rows(
        clique_edges_df, {tuple(pair) for pair in endpoint_cliques if len(pair) == 2}
    )


def test_star_farm_avoids_pair_explosion(spark):
    """50,000 accounts star three repos within a five-minute window that crosses an hour boundary."""
    staged_df = spark.range(50_000).select(
        F.col("id").cast("string").alias("actor_login"),
        F.explode(F.lit(["x", "y", "z"])).alias("repo_name"),
    )
    seconds = (
        int(at(1).timestamp())
        - 150
        + F.pmod(F.xxhash64("actor_login", "repo_name"), F.lit(300))
    )
    staged_df = staged_df.withColumns(
        {"event_type": F.lit("WatchEvent"), "created_at": F.timestamp_seconds(seconds)}
    )
    assert_rows(
        star_rings(staged_df).groupBy("ring", "ring_size", "links").count(),
        [("0", 50_000, 49_999, 50_000)],
    )


def test_randomly_overlapping_hubs_do_not_materialize_all_pairs(spark, tmp_path):
    rng = Random(0)
    audiences = {
        f"repo{n}": {f"hub{hub}" for hub in range(30) if rng.random() < 0.5}
        for n in range(400)
    }
    staged_df = make_stars_df(spark, audiences)
    with patch.object(scratch, "_shared_folder", return_value=str(tmp_path)):
        assert_rows(
            related_repos(staged_df, staged_df),
            brute_force_related_repos(audiences, audiences),
        )
    materialized_rows = sum(
        pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
    )
    assert 0 < materialized_rows < 5 * sum(map(len, audiences.values()))


def test_ring_accounts_uses_only_first_star_per_account_and_repo(spark):
    def make_stars(actor, *offsets):
        return [
            make_event(at(1) + timedelta(seconds=s), repo, actor, "WatchEvent")
            for repo, s in product("xyz", offsets)
        ]

    staged_df = make_staged_df(
        spark,
        make_stars("a", 0)
        + make_stars("b", 600)
        + make_stars("too slow", 1201)
        + make_stars("earlier", -601, 0),
    )
    assert_rows(ring_accounts(staged_df), [("a", 1, 3), ("b", 1, 3)])


def test_hot_repos_avoid_pair_explosion(spark):
    """100,000 accounts star two repos in the same second, making an all-pairs self-join infeasible."""
    repos = F.explode(
        F.array(
            F.lit("viral/a"),
            F.lit("viral/b"),
            F.greatest("id", F.lit(1)).cast("string"),
        )
    )
    staged_df = spark.range(100_000).select(
        F.col("id").cast("string").alias("actor_login"), repos.alias("repo_name")
    )
    staged_df = staged_df.withColumns(
        {"event_type": F.lit("WatchEvent"), "created_at": F.lit(at(1))}
    )
    assert_rows(ring_accounts(staged_df), [("0", 1, 3), ("1", 1, 3)])


def test_hub_accounts_avoid_pair_explosion(spark):
    """Two hub accounts star 50,000 repos. Each repo has three other stargazers; only the first two repos share theirs."""
    non_hub_actors = [
        F.concat(F.greatest("id", F.lit(1)).cast("string"), F.lit(suffix))
        for suffix in "abc"
    ]
    actors = F.explode(F.array(F.lit("hub0"), F.lit("hub1"), *non_hub_actors))
    staged_df = spark.range(50_000).select(
        F.col("id").cast("string").alias("repo_name"), actors.alias("actor_login")
    )
    staged_df = staged_df.withColumn("event_type", F.lit("WatchEvent"))
    assert_rows(similar_audiences(staged_df), [("0", "1", 5, 1.0)])
    assert_rows(
        related_repos(staged_df, staged_df).groupBy("shared").count(),
        [(5, 2), (2, 249_998)],
    )
