"""Connected components, computed in a number of iterations logarithmic in component size."""

from collections.abc import Callable
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upswell.operators.skew import choose_join_strategy
from upswell.scratch import materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with its ``component``, the minimum node ID in that component.

    ``edges`` must have columns ``high`` and ``low``, with ``high > low``. Alternating large-star and small-star steps
    rewire edges to smaller node IDs until each component is a star centred on its minimum (Kiveris et al., 2014).
    """
    # The edge count never increases, so the join strategy only needs to be chosen once.
    join = choose_join_strategy(edges.sparkSession, edges.count())
    steps = cycle([_large_star, _small_star])
    unchanged_steps = 0
    while unchanged_steps < 2:
        rewired_df = (
            next(steps)(edges, join)
            .groupBy("high", "low")
            .agg(F.max("moved").alias("moved"))
        )
        edges, metrics = materialize_with_metrics(rewired_df, moved=F.count_if("moved"))
        edges = edges.drop("moved")
        unchanged_steps = 0 if metrics["moved"] else unchanged_steps + 1
    roots_df = edges.selectExpr("low AS node", "low AS component").distinct()
    return edges.selectExpr("high AS node", "low AS component").unionByName(roots_df)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame, join: Callable[..., DataFrame]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = join(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), ["low"], "left"
    )
    return joined_df.selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame, join: Callable[..., DataFrame]) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = join(edges, _min_neighbours(edges), ["high"])
    return joined_df.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low", "low != lowest AS moved"
    )
