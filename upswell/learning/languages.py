"""Infer a repo's missing language from the other repos that its accounts are active in."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from upswell.functions.scores import round_score
from upswell.graphs.network import distinct_edges
from upswell.learning.evaluation import EvaluationResult, is_held_out, report_metrics
from upswell.operators.dimension import get_active_repos, deduplicate_languages
from upswell.operators.ranking import most_frequent
from upswell.operators.skew import SkewAwareLookup
from upswell.scratch import materialize_with_metrics


def infer_languages(
    staged: DataFrame, languages: DataFrame, model_dir: str
) -> EvaluationResult:
    """Predict a language for each unlabelled active repo and for a 20% holdout of the labelled ones.

    Uses weighted voting: each account has one vote, split according to the language distribution of its training repos.
    A single-language account gives its full weight to that language, while a site-wide bot adds little to any one.
    Repos without votes fall back to the most common training language. Holdout accuracy is written to ``model_dir``,
    which must be a new directory.
    """
    edges = distinct_edges(staged)
    labels = deduplicate_languages(languages).withColumnRenamed(
        "primary_language", "known_language"
    )
    has_label = F.isnotnull("known_language")
    held_out = F.col("held_out")
    labelled = get_active_repos(edges).join(labels, "repo_name", "left")
    repo_lookup = SkewAwareLookup(
        labelled.withColumn("held_out", has_label & is_held_out("repo_name")),
        "repo_name",
    )
    edges = repo_lookup.join(edges)
    is_training = has_label & ~held_out
    frequencies = repo_lookup.rows.filter(is_training).groupBy("known_language").count()
    most_common = F.lit(
        frequencies.agg(most_frequent("known_language", "count")).first()[0]
    ).cast("string")

    actor_languages = (
        edges.filter(is_training)
        .groupBy("actor_login", F.col("known_language").alias("language"))
        .count()
    )
    weight = F.col("count") / F.sum("count").over(Window.partitionBy("actor_login"))
    vote_lookup = SkewAwareLookup(
        actor_languages.select("actor_login", "language", weight.alias("vote")),
        "actor_login",
    )
    votes = vote_lookup.join(edges.filter(~is_training))
    vote_totals = votes.groupBy("repo_name", "language").agg(
        round_score(F.sum("vote")).alias("votes")
    )
    top_languages = vote_totals.groupBy("repo_name").agg(
        most_frequent("language", "votes").alias("winner")
    )

    scored_repos = repo_lookup.rows.filter(~is_training).join(
        top_languages, "repo_name", "left"
    )
    predicted_language = F.coalesce("winner", most_common).alias("predicted_language")
    predictions, metrics = materialize_with_metrics(
        scored_repos.select(
            "repo_name", "known_language", held_out, predicted_language
        ),
        held_out_repos=F.count_if(held_out),
        accuracy=_held_out_accuracy(F.col("predicted_language")),
        accuracy_of_most_common=_held_out_accuracy(most_common),
    )
    return report_metrics(predictions, metrics, model_dir)


def _held_out_accuracy(prediction: Column) -> Column:
    return F.avg(
        F.when(
            F.col("held_out"), (prediction == F.col("known_language")).cast("double")
        )
    )
