"""PageRank for repos on the bipartite repo-account graph."""

import logging
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upswell.graphs.network import AudienceNetwork
from upswell.scratch import materialize_with_metrics

logger = logging.getLogger(__name__)


def repo_influence(
    staged: DataFrame,
    reset_prob: float = 0.15,
    tolerance: float = 0.01,
    max_iter: int = 100,
) -> DataFrame:
    """Return each repo's account count and ``influence`` (PageRank with mean 1) within relative error ``tolerance``.

    At each step, the random walk either teleports to a random repo, with probability ``reset_prob``, or moves to one of
    the repo's accounts and then to one of that account's repos. Influence is a repo's stationary probability multiplied
    by the number of repos.

    Without teleportation, a distribution proportional to audience size is stationary. So if no repo's residual exceeds
    ``t * (1 + actors / scale)``, no relative error exceeds ``t * (1 + max(actors / influence) / scale) / reset_prob``.
    This is the convergence criterion. Unlike a plain residual bound, it needs no extra iterations as the largest repo
    grows.
    """
    with AudienceNetwork(staged) as network:
        state, scale = _initial_estimate(network.repos, reset_prob), 1.0
        for iteration, (momentum, gain) in enumerate(
            islice(_chebyshev_weights(reset_prob), max_iter), start=1
        ):
            updated = _random_walk_step(
                network,
                state.withColumn("estimate", F.col("estimate") + F.col("step")),
                reset_prob,
            )
            residual = F.col("influence") - F.col("estimate")
            state, metrics = materialize_with_metrics(
                updated.withColumn("step", F.col("step") * momentum + residual * gain),
                residual=F.zeroifnull(
                    F.max(F.abs(residual) / (1 + F.col("actors") / scale))
                ),
                scale=F.zeroifnull(
                    F.max(F.col("actors") / F.greatest("influence", F.lit(reset_prob)))
                ),
            )
            error_bound = (
                metrics["residual"] * (1 + metrics["scale"] / scale) / reset_prob
            )
            logger.info(
                "Influence after pass %d: relative error at most %.4f",
                iteration,
                error_bound,
            )
            if error_bound <= tolerance:
                scored_repos = network.repos.join(
                    state.select("repo", "influence"), "repo"
                )
                return scored_repos.select("repo_name", "actors", "influence")
            scale = metrics["scale"]
    raise RuntimeError(
        f"influence did not come within {tolerance} in {max_iter} passes"
    )


def _initial_estimate(repos: DataFrame, reset_prob: float) -> DataFrame:
    """Initialise influence from relative audience size, which is exact without teleportation. Isolated repos get 1."""
    has_edges = F.col("repo_degree") > 0
    [mean_audience] = repos.filter(has_edges).agg(F.avg("actors")).first()
    estimate = F.when(
        has_edges, reset_prob + (1 - reset_prob) * F.col("actors") / mean_audience
    ).otherwise(1.0)
    return repos.select(
        "repo",
        "repo_degree",
        "actors",
        estimate.alias("estimate"),
        F.lit(0.0).alias("step"),
    )


def _random_walk_step(
    network: AudienceNetwork, state: DataFrame, reset_prob: float
) -> DataFrame:
    """Compute ``influence`` by applying one random walk step to ``estimate``."""
    flow_per_account = F.col("estimate") / F.col("actors")
    messages_by_account = network.send(
        state, "repo", flow_per_account.alias("flow")
    ).groupBy("actor", "actor_degree")
    account_outflow = messages_by_account.agg(
        (F.sum("flow") / F.col("actor_degree")).alias("flow")
    )
    repo_inflow = (
        network.send(account_outflow, "actor", "flow")
        .groupBy("repo")
        .agg(F.sum("flow").alias("flow"))
    )
    # An account that is active in only one repo acts as a self-loop.
    self_loop_flow = flow_per_account * (F.col("actors") - F.col("repo_degree"))
    influence = reset_prob + (1 - reset_prob) * (F.zeroifnull("flow") + self_loop_flow)
    return (
        state.join(repo_inflow.hint("merge"), "repo", "left")
        .withColumn("influence", influence)
        .drop("flow")
    )


def _chebyshev_weights(reset_prob: float) -> Iterator[tuple[float, float]]:
    """Yield the Chebyshev iteration weights for the previous step and the residual.

    The repo-account-repo transition matrix has no negative eigenvalues, so the system's eigenvalues lie between
    ``reset_prob`` and 1. Using these bounds gives a convergence factor of 0.44 per iteration at the default
    ``reset_prob``, compared with 0.85 for plain power iteration.
    """
    centre = (1 + reset_prob) / 2
    radius = (1 - reset_prob) / 2
    ratio = radius / centre
    yield 0.0, 1 / centre
    while True:
        previous_ratio = ratio
        ratio = 1 / (2 * centre / radius - ratio)
        yield ratio * previous_ratio, 2 * ratio / radius
