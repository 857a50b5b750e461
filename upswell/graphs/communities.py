"""Community detection that groups repos by shared accounts, without requiring metadata."""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upswell.graphs.network import OTHER_SIDE, AudienceNetwork
from upswell.operators.ranking import most_frequent
from upswell.operators.skew import SkewAwareLookup
from upswell.operators.trends import roll_up
from upswell.scratch import materialize, materialize_with_metrics
from upswell.settings import DEFAULTS, TrendSettings

logger = logging.getLogger(__name__)


def find_communities(
    staged: DataFrame,
    resolution: float = 2.0,
    min_gain: float = 0.02,
    max_sweeps: int = 100,
) -> DataFrame:
    """Return each repo with its ``actors`` count, its ``community`` and that community's repo count.

    Uses label propagation to optimize bipartite modularity (Barber and Clark, 2009). Each sweep assigns every account,
    then every repo, to the community where its edge count most exceeds the count expected by chance. This correction
    prevents a site-wide bot or a very large repo from merging all communities. A higher ``resolution`` strengthens it
    and yields smaller communities. Iteration stops when a sweep improves modularity by less than ``min_gain``, and the
    best assignment is kept. Raises RuntimeError if it does not converge within ``max_sweeps``.

    Each community is named after its repo with the most accounts. A repo with no shared accounts forms a singleton.
    """
    with AudienceNetwork(staged) as network:
        # Use name hashes rather than node IDs so that tie-breaking is deterministic regardless of partitioning.
        initial_label = F.xxhash64("repo_name")
        repo_labels_df = network.repos.select(
            "repo", "repo_degree", initial_label.alias("label")
        )
        best_modularity = -math.inf
        for sweep in range(1, max_sweeps + 1):
            actor_labels_df, _ = _adopt_labels(
                network, repo_labels_df, "repo", resolution
            )
            new_repo_labels_df, modularity = _adopt_labels(
                network, actor_labels_df, "actor", resolution
            )
            logger.info("Modularity after sweep %d: %.3f", sweep, modularity)
            gain = modularity - best_modularity
            if gain > 0:
                repo_labels_df, best_modularity = new_repo_labels_df, modularity
            if gain <= 0 or gain < min_gain:
                break
        else:
            raise RuntimeError(
                f"the communities had not settled after {max_sweeps} sweeps"
            )
    members_df = network.repos.join(
        repo_labels_df.select("repo", "label"), "repo", "left"
    )
    members_df = members_df.select(
        "repo_name", "actors", F.coalesce("label", initial_label).alias("label")
    )
    communities_df = members_df.groupBy("label").agg(
        most_frequent("repo_name", "actors").alias("community"),
        F.count("*").alias("community_repos"),
    )
    return SkewAwareLookup(communities_df, "label").join(members_df).drop("label")


def _adopt_labels(
    network: AudienceNetwork, senders: DataFrame, side: str, resolution: float
) -> tuple[DataFrame, float]:
    """Propagate labels from ``side`` and return each receiving node's best label and the resulting modularity."""
    receiver_cols = [OTHER_SIDE[side], f"{OTHER_SIDE[side]}_degree"]
    edge_count = max(network.link_count, 1)
    volume_lookup = SkewAwareLookup(
        senders.groupBy("label").agg(F.sum(f"{side}_degree").alias("volume")), "label"
    )
    candidates_df = (
        network.send(volume_lookup.join(senders), side, "label", "volume")
        .groupBy(*receiver_cols, "label", "volume")
        .count()
    )
    expected_edges = F.col("volume") / edge_count * F.col(receiver_cols[1])
    surplus = (F.col("count") - expected_edges).alias("surplus")
    # Round scores to whole edges and break ties in favour of the larger community. Otherwise the smallest community
    # would narrowly win every tie, and propagation would stall with many tiny communities.
    rank_key = F.struct(
        F.rint(F.col("count") - expected_edges * resolution), "volume", "label", surplus
    )
    best_labels_df = (
        candidates_df.groupBy(*receiver_cols)
        .agg(F.max(rank_key).alias("best"))
        .select(*receiver_cols, "best.label", "best.surplus")
    )
    labels_df, metrics = materialize_with_metrics(
        best_labels_df, surplus=F.zeroifnull(F.sum("surplus"))
    )
    return labels_df.drop("surplus"), metrics["surplus"] / edge_count


def trending_communities(
    trends_df: DataFrame, members_df: DataFrame, settings: TrendSettings = DEFAULTS
) -> DataFrame:
    """Aggregate trending repos by day and community, using the same rollup as the language mart."""
    scored_df = materialize(trends_df.join(members_df, "repo_name"))
    sizes_df = scored_df.select("community", "community_repos").distinct()
    totals_df = roll_up(scored_df, "community", settings)
    return totals_df.join(sizes_df, "community").select(
        "event_date", "community", "community_repos", *totals_df.columns[2:]
    )
