"""Forecast a trending repo's next-day event count to distinguish sustained trends from short spikes."""

from datetime import date

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upswell.learning.evaluation import (
    EvaluationResult,
    model_path,
    report_metrics,
    with_feature_vector,
)
from upswell.operators.activity import REPO_DAY_KEY, first_day, last_day
from upswell.operators.trends import (
    filter_min_events,
    filter_eligible_series,
    lookback_window,
    with_next_day_events,
)
from upswell.scratch import materialize_with_metrics
from upswell.settings import DEFAULTS, TrendSettings

# The columns of the activity table that the forecast uses.
COUNT_COLUMNS = ("events_total", "actors_unique", "stars", "pushes")

_SATURDAY = 5
_MAX_LOG_COUNT = 43.0


def forecast_next_day(
    activity: DataFrame,
    cutoff: date,
    model_dir: str,
    settings: TrendSettings = DEFAULTS,
) -> EvaluationResult:
    """Train on repo-days before ``cutoff`` and predict next-day events for those on or after it.

    Only repo-days that meet the minimum event count are used. The model is a ridge regression on log-transformed
    counts. It is saved to ``model_dir``, which must be a new directory, and reloaded for prediction. With no training
    data, the forecast falls back to the current day's count.
    """
    is_training = F.col("event_date") < cutoff
    target = F.log1p("actual_next")
    examples, train_stats = materialize_with_metrics(
        _build_examples(activity, settings), mean=F.avg(F.when(is_training, target))
    )
    test_df = examples.filter(~is_training)
    if train_stats["mean"] is None:
        predictions = test_df.drop("features").withColumn(
            "predicted_next", F.col("events_today").cast("double")
        )
    else:
        train_df = examples.filter(is_training & target.isNotNull()).withColumn(
            "label", target
        )
        LinearRegression(regParam=0.01, solver="normal").fit(
            with_feature_vector(train_df)
        ).save(model_path(model_dir))
        predictions = _with_prediction(test_df, model_dir)
    forecasts = {
        "model": F.log1p("predicted_next"),
        "same_as_today": F.log1p("events_today"),
        "training_mean": F.lit(train_stats["mean"]),
    }
    errors = [
        F.sqrt(F.avg((forecast - target) ** 2)).alias(f"rmsle_{name}")
        for name, forecast in forecasts.items()
    ]
    return report_metrics(
        predictions,
        predictions.agg(F.count(target).alias("examples"), *errors).first().asDict(),
        model_dir,
    )


def predict_next_day(
    activity: DataFrame, model_dir: str, settings: TrendSettings = DEFAULTS
) -> DataFrame:
    """Predict next-day events per eligible repo-day using the model saved to ``model_dir`` by ``forecast_next_day``."""
    return _with_prediction(_build_examples(activity, settings), model_dir)


def _build_examples(activity: DataFrame, settings: TrendSettings) -> DataFrame:
    """Return eligible repo-days with their ``features`` and next-day event count (null on the table's last day)."""
    days_on_record = F.datediff("event_date", first_day(activity))
    series = activity.withColumns(
        {"events_today": F.col("events_total"), "days_on_record": days_on_record}
    )
    series = with_next_day_events(filter_eligible_series(series, settings.min_events))
    examples = filter_min_events(
        series.withColumn("features", _build_features(settings.lookback_days)), settings
    )
    actual = F.when(F.col("event_date") < last_day(activity), F.col("events_next"))
    return examples.select(
        *REPO_DAY_KEY, "events_today", actual.alias("actual_next"), "features"
    )


def _build_features(lookback_days: int) -> Column:
    """Build a repo's feature array from the data available at the end of each day."""
    history_window = lookback_window(lookback_days)
    log_events = F.log1p("events_total")
    observed_days = F.greatest(
        F.least("days_on_record", F.lit(lookback_days)), F.lit(1)
    )
    log_counts = [F.log1p(column) for column in COUNT_COLUMNS]
    lagged_log_events = F.zeroifnull(F.sum(log_events).over(lookback_window(1)))
    rolling_mean = F.zeroifnull(F.sum(log_events).over(history_window)) / observed_days
    active_day_ratio = F.count("*").over(history_window) / observed_days
    weekend_flags = [
        F.weekday(F.date_add("event_date", offset)) >= _SATURDAY for offset in (0, 1)
    ]
    flags = [
        flag.cast("double") for flag in (F.col("days_on_record") == 0, *weekend_flags)
    ]
    return F.array(
        *log_counts, lagged_log_events, rolling_mean, active_day_ratio, *flags
    )


def _with_prediction(examples: DataFrame, model_dir: str) -> DataFrame:
    predictions = LinearRegressionModel.load(model_path(model_dir)).transform(
        with_feature_vector(examples)
    )
    predicted_events = F.expm1(
        F.least(F.greatest("prediction", F.lit(0.0)), F.lit(_MAX_LOG_COUNT))
    )
    return predictions.withColumn("predicted_next", predicted_events).drop(
        "features", "prediction"
    )
