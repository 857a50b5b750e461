"""Shared model utilities: feature vectors, the holdout split and the model directory layout."""

import logging
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)

_HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class EvaluationResult:
    """A model's predictions and holdout metrics. A metric is None if there was not enough data to compute it."""

    predictions: DataFrame
    quality: dict[str, float | None]


def with_feature_vector(examples: DataFrame) -> DataFrame:
    """Convert the ``features`` array to the vector type that Spark ML expects."""
    return examples.withColumn("features", array_to_vector(F.col("features")))


def model_path(model_dir: str) -> str:
    """Return the path of the saved model inside ``model_dir``."""
    return f"{model_dir}/model"


def is_held_out(key_col: str) -> Column:
    """Return whether a row is in the 20% holdout set. The split hashes ``key_col``, so it is stable across runs."""
    return F.crc32(F.col(key_col).cast("binary")) % _HOLDOUT_MODULUS == 0


def report_metrics(
    predictions: DataFrame, metrics: dict[str, float | None], model_dir: str
) -> EvaluationResult:
    """Log the holdout metrics and write them as JSON to the ``quality`` subdirectory of ``model_dir``."""
    logger.info("Held-out quality of %s: %s", model_dir, metrics)
    metric_cols = [
        F.lit(value).cast("double").alias(name) for name, value in metrics.items()
    ]
    metrics_df = predictions.sparkSession.range(1, numPartitions=1).select(*metric_cols)
    metrics_df.write.json(f"{model_dir}/quality", ignoreNullFields=False)
    return EvaluationResult(predictions, metrics)
