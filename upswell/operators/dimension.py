"""The repo dimension, built from the language and license snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upswell.functions.labels import primary_language
from upswell.operators.skew import SkewAwareLookup
from upswell.scratch import materialize


def with_metadata(
    df: DataFrame, languages: DataFrame, licenses: DataFrame
) -> DataFrame:
    """Add ``primary_language``, ``all_languages`` and ``license`` by joining on the exact repo name.

    Repos missing from a snapshot get nulls and an empty array. A repo with m language rows and n license rows fans out
    to m * n rows; ``quality.audit_metadata`` lists those repos.
    """
    with_primary = languages.withColumn(
        "primary_language", primary_language("language")
    )
    joined = df.join(with_primary, "repo_name", "left").join(
        licenses, "repo_name", "left"
    )
    all_languages = F.coalesce("language", F.array()).alias("all_languages")
    return joined.select(*df.columns, "primary_language", all_languages, "license")


def get_active_repos(activity: DataFrame) -> DataFrame:
    """Return the distinct names of repos with activity."""
    return activity.select("repo_name").distinct()


def repo_dim(
    activity: DataFrame, languages: DataFrame, licenses: DataFrame
) -> DataFrame:
    """Build the repo dimension with metadata for every active repo."""
    return with_metadata(get_active_repos(activity), languages, licenses)


def filter_to_repos(df: DataFrame, *tables: DataFrame) -> list[DataFrame]:
    """Filter each table to the repos in ``df``. The tables are not shuffled if the repo list is small enough."""
    repo_lookup = SkewAwareLookup(get_active_repos(df), "repo_name")
    return [repo_lookup.join(table, "left_semi") for table in tables]


def build_new_dim_rows(
    activity: DataFrame, dim: DataFrame, languages: DataFrame, licenses: DataFrame
) -> DataFrame:
    """Build the rows missing from ``dim`` for an incremental activity batch, joining only that batch's repos."""
    [existing_repos] = filter_to_repos(activity, dim.select("repo_name"))
    new_repos = materialize(
        get_active_repos(activity).join(existing_repos, "repo_name", "left_anti")
    )
    return with_metadata(new_repos, *filter_to_repos(new_repos, languages, licenses))


def deduplicate_languages(languages: DataFrame) -> DataFrame:
    """Return the minimum primary language for each repo that has one, so totals do not double-count events."""
    repo_languages = languages.select(
        "repo_name", primary_language("language").alias("primary_language")
    )
    return (
        repo_languages.groupBy("repo_name")
        .agg(F.min("primary_language").alias("primary_language"))
        .dropna()
    )


def deduplicate_repo_metadata(languages: DataFrame, licenses: DataFrame) -> DataFrame:
    """Return one row per repo in either snapshot, with its minimum primary language and license (null if missing)."""
    repo_languages = languages.select(
        "repo_name", primary_language("language").alias("primary_language")
    )
    metadata = repo_languages.unionByName(licenses, allowMissingColumns=True).dropna(
        subset="repo_name"
    )
    return metadata.groupBy("repo_name").agg(
        *[F.min(name).alias(name) for name in ("primary_language", "license")]
    )
