"""Bipartite graph of repos and their active accounts, partitioned for iterative message passing."""

from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upswell.operators.skew import SkewAwareLookup, get_hot_key_threshold
from upswell.scratch import materialize, materialize_with_metrics

OTHER_SIDE = {"repo": "actor", "actor": "repo"}


def distinct_edges(staged: DataFrame) -> DataFrame:
    """Return the distinct (repo, account) pairs in the staged events."""
    return materialize(staged.select("repo_name", "actor_login").distinct())


class AudienceNetwork:
    """Bipartite repo-account graph with numeric node IDs. Use it as a context manager.

    Accounts active in only one repo connect no repos and are excluded. Edges are cached twice, partitioned once by each
    side, so an iteration shuffles only node values and pre-aggregated messages. A hot node's edges are salted across
    several partitions, and its value is replicated to each. If an executor is lost, its cached partitions are rebuilt
    from the materialized edges.

    Attributes:
        repos: One row per repo: ``repo`` (ID), ``repo_name``, ``actors`` (total accounts) and ``repo_degree`` (edges).
        link_count: The number of edges.
    """

    def __init__(self, staged: DataFrame) -> None:
        self._links_per_task = get_hot_key_threshold(staged.sparkSession)
        pairs = distinct_edges(staged)
        multi_repo_actors = (
            pairs.groupBy("actor_login")
            .agg(F.count("*").alias("actor_degree"))
            .filter("actor_degree > 1")
        )
        # Lookups are materialized before use, so a task retry cannot change the generated IDs.
        actor_lookup = SkewAwareLookup(
            multi_repo_actors.withColumn("actor", F.monotonically_increasing_id()),
            "actor_login",
        )
        pairs = actor_lookup.join(pairs, "left")
        degrees = pairs.groupBy("repo_name").agg(
            F.count("*").alias("actors"), F.count("actor").alias("repo_degree")
        )
        repo_lookup = SkewAwareLookup(
            degrees.withColumn("repo", F.monotonically_increasing_id()), "repo_name"
        )
        edges, metrics = materialize_with_metrics(
            repo_lookup.join(pairs.dropna(subset="actor")).select(
                "repo", "repo_degree", "actor", "actor_degree"
            ),
            links=F.count("*"),
        )
        self.repos: DataFrame = repo_lookup.rows
        self.link_count: int = metrics["links"]
        self._links_from = {side: self._cached_by(edges, side) for side in OTHER_SIDE}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for edges in self._links_from.values():
            edges.unpersist()

    def send(self, nodes: DataFrame, side: str, *values: Column | str) -> DataFrame:
        """Send ``values`` from the ``nodes`` on one side of the graph along all their edges.

        ``nodes`` must contain that side's ID and degree columns. Returns one row per edge, with the destination node's
        ID and degree, and the values.
        """
        salts = F.explode(F.sequence(F.lit(0), self._pieces(side) - 1)).alias("piece")
        replicated = nodes.filter(F.col(f"{side}_degree") > 0).select(
            side, salts, *values
        )
        return (
            self._links_from[side]
            .join(replicated.hint("merge"), [side, "piece"])
            .drop(side, "piece")
        )

    def _cached_by(self, edges: DataFrame, side: str) -> DataFrame:
        other_side = OTHER_SIDE[side]
        num_partitions = int(
            edges.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        salt = F.pmod(F.xxhash64(other_side), self._pieces(side)).alias("piece")
        outgoing = edges.select(side, salt, other_side, f"{other_side}_degree")
        return (
            outgoing.repartition(num_partitions, side, "piece")
            .sortWithinPartitions(side, "piece")
            .persist()
        )

    def _pieces(self, side: str) -> Column:
        return F.ceil(F.col(f"{side}_degree") / self._links_per_task)
