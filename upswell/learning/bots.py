"""Distinguish bots and star sellers from humans using only behavioural features, trained on hand-labelled accounts."""

import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upswell.functions.labels import matches_measure
from upswell.functions.times import DAY_SECONDS, utc_hour_of_day
from upswell.learning.evaluation import (
    EvaluationResult,
    is_held_out,
    model_path,
    report_metrics,
    with_feature_vector,
)
from upswell.operators.activity import count_by_event_type
from upswell.operators.skew import SkewAwareLookup
from upswell.scratch import materialize, materialize_with_metrics
from upswell.settings import COUNTED_EVENT_TYPES

_CROWD_SECONDS = 600


def classify_accounts(
    staged: DataFrame, labels: DataFrame, model_dir: str
) -> EvaluationResult:
    """Train a classifier and predict a bot probability for every active account.

    Fits a logistic regression on the labelled accounts, excluding held-out ones and those with conflicting labels. The
    model is saved to ``model_dir``, which must be a new directory, and reloaded for scoring. If either class is missing
    from the training set, every account gets the same probability.
    """
    consensus_label = F.when(F.min("is_bot") == F.max("is_bot"), F.min("is_bot"))
    account_labels = labels.groupBy("actor_login").agg(consensus_label.alias("label"))
    labelled = account_behaviour(staged).join(account_labels, "actor_login", "left")
    label = F.col("label")
    held_out = F.col("held_out")
    accounts, class_counts = materialize_with_metrics(
        labelled.withColumn("held_out", is_held_out("actor_login")),
        bots=F.count_if(label & ~held_out),
        people=F.count_if(~label & ~held_out),
        held_out_bots=F.count_if(label & held_out),
        held_out_people=F.count_if(~label & held_out),
    )
    accounts = accounts.withColumn("target", label.cast("double"))
    if class_counts["bots"] and class_counts["people"]:
        estimator = LogisticRegression(
            labelCol="target", regParam=1e-3, maxIter=50, tol=1e-4
        )
        estimator.fit(
            with_feature_vector(accounts.filter(label.isNotNull() & ~held_out))
        ).save(model_path(model_dir))
        scored = _with_probability(accounts, model_dir)
    else:
        smoothed_prior = (class_counts["bots"] + 1) / (
            class_counts["bots"] + class_counts["people"] + 2
        )
        scored = accounts.withColumn("bot_probability", F.lit(smoothed_prior))
    roc_auc = None
    if class_counts["held_out_bots"] and class_counts["held_out_people"]:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="bot_probability", labelCol="target"
        )
        roc_auc = evaluator.evaluate(scored.filter(label.isNotNull() & held_out))
    predictions = scored.select(
        "actor_login", "events", "label", "held_out", "bot_probability"
    )
    return report_metrics(
        predictions, {**class_counts, "area_under_roc": roc_auc}, model_dir
    )


def score_accounts(staged: DataFrame, model_dir: str) -> DataFrame:
    """Predict each active account's bot probability using the model saved to ``model_dir`` by ``classify_accounts``."""
    return _with_probability(account_behaviour(staged), model_dir).select(
        "actor_login", "events", "bot_probability"
    )


def account_behaviour(staged: DataFrame) -> DataFrame:
    """Compute each account's ``events``, ``hours``, ``days`` and ``types`` counts and its behavioural ``features``.

    Events are first aggregated to one row per account and repo. Distinct hours, days and types are counted exactly,
    using sets that are partially aggregated before the shuffle and stay small because all three have low cardinality.
    """
    epoch_seconds = F.unix_seconds("created_at")
    time_of_day_angle = epoch_seconds * (2 * math.pi / DAY_SECONDS)
    dimensions = {
        "hours": utc_hour_of_day("created_at"),
        "days": F.col("event_date"),
        "types": F.struct("event_type"),
    }
    distinct_counts = staged.groupBy("actor_login").agg(
        *[F.size(F.collect_set(dimensions[name])).alias(name) for name in dimensions]
    )
    interactions = materialize(
        staged.groupBy("actor_login", "repo_name").agg(
            F.count("*").alias("events"),
            *count_by_event_type(),
            F.sum(F.cos(time_of_day_angle)).alias("clock_x"),
            F.sum(F.sin(time_of_day_angle)).alias("clock_y"),
            F.floor(
                F.min(F.when(matches_measure("stars"), epoch_seconds)) / _CROWD_SECONDS
            ).alias("star_slot"),
        )
    )
    repo_totals = SkewAwareLookup(
        interactions.groupBy("repo_name").agg(F.sum("events").alias("repo_events")),
        "repo_name",
    )
    stars_by_slot = interactions.dropna(subset="star_slot").groupBy(
        "repo_name", "star_slot"
    )
    slot_counts = SkewAwareLookup(
        stars_by_slot.agg(F.count("*").alias("crowd")).filter("crowd > 1"),
        "repo_name",
        "star_slot",
    )
    total_events = F.sum("events")
    volume_features = [F.log(total_events), F.log(F.count("*"))]
    type_shares = [F.sum(measure) / total_events for measure in COUNTED_EVENT_TYPES]
    time_of_day_concentration = (
        F.hypot(F.sum("clock_x"), F.sum("clock_y")) / total_events
    )
    co_activity_features = [
        F.avg(F.log("repo_events")),
        F.avg(F.zeroifnull(F.log("crowd"))),
    ]
    features = F.array(
        *volume_features, *type_shares, time_of_day_concentration, *co_activity_features
    )
    per_account = slot_counts.join(repo_totals.join(interactions), "left").groupBy(
        "actor_login"
    )
    account_features = per_account.agg(
        total_events.alias("events"), features.alias("features")
    ).join(distinct_counts, "actor_login")
    return account_features.withColumn(
        "features", F.concat("features", F.array(*map(F.log, dimensions)))
    )


def _with_probability(accounts: DataFrame, model_dir: str) -> DataFrame:
    predictions = LogisticRegressionModel.load(model_path(model_dir)).transform(
        with_feature_vector(accounts)
    )
    return predictions.withColumn(
        "bot_probability", vector_to_array(F.col("probability"))[1]
    )
