"""Graph queries over contribution, star and fork relationships."""

from pyspark.sql import DataFrame, SparkSession

from upswell.graphs import communities, forks, influence, related, similar
from upswell.graphs import star_rings as rings
from upswell.operators import regrouped
from upswell.queries.context import DerivedTables


def related_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five repos by stargazer overlap for each trending repo."""
    data = DerivedTables(spark, data_dir)
    return related.related_repos(data.staged, data.trends)


def approx_similar_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of repos with similar sets of active accounts."""
    return similar.similar_audiences(DerivedTables(spark, data_dir).staged)


def repo_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repo's centrality in the repo-account graph."""
    return influence.repo_influence(DerivedTables(spark, data_dir).staged)


def fork_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fork with its root repo and the total activity of its fork family."""
    return forks.fork_lineage(DerivedTables(spark, data_dir).staged)


def fork_family_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trend scores per fork family (a root repo and all its forks)."""
    return forks.family_trends(DerivedTables(spark, data_dir).staged)


def star_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts that star the same repos within a short time window."""
    return rings.star_rings(DerivedTables(spark, data_dir).staged)


def scores_without_star_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trend scores with and without events from star ring accounts."""
    staged = DerivedTables(spark, data_dir).staged
    return regrouped.score_without_accounts(staged, rings.ring_accounts(staged))


def repo_community_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each active repo to a community based on shared accounts."""
    return communities.find_communities(DerivedTables(spark, data_dir).staged)


def repo_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trend totals and the top five repos per day and community."""
    return communities.trending_communities(
        DerivedTables(spark, data_dir).trends, repo_community_members(spark, data_dir)
    )
