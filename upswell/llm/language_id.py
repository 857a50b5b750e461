"""Language identification using a model trained on labelled documents."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from upswell.llm.batches import make_text_udf
from upswell.llm.columns import utf8
from upswell.llm.frames import materialize_to_scratch, with_struct_fields
from upswell.llm.subword_model import SubwordModel, calibrate, train
from upswell.operators.skew import SkewAwareLookup

UNDETERMINED = "und"

# Character lengths of the training examples sampled per document. Short examples expose the model to ambiguous input.
_EXAMPLE_CHARS = (12, 24, 48, 96, 192, 384)
_MAX_OVERSAMPLING = 8
_CALIBRATION_INTERVAL = 5
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


def fit_language_model(
    docs_df: DataFrame,
    max_per_language: int = 1000,
    max_documents: int = 20_000,
    precision: float = 0.995,
    seed: int = 0,
) -> SubwordModel:
    """Train a language classifier on ``text`` and ``lang``, skipping unlabelled rows and texts without letters.

    Distinct texts are sampled by hash, up to ``max_per_language`` per language and ``max_documents`` in total. Each
    contributes six passages at pseudorandom offsets, and texts are oversampled when both limits allow. Every fifth text
    is held out to calibrate the scores, so that accepted predictions have approximately the given ``precision``.
    """
    labelled_df = docs_df.filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    ).select("lang", "text", F.xxhash64(F.lit(seed), "text").alias("draw"))
    sample_df = labelled_df.join(
        F.broadcast(
            _sample_training_texts(labelled_df, max_per_language, max_documents)
        ),
        ["lang", "draw"],
    )
    passages = F.flatten(F.transform(F.sequence(F.lit(1), "times"), _sample_passages))
    sample_rows = sorted(
        sample_df.select("place", "lang", passages).distinct().collect()
    )

    def get_examples(for_calibration: bool) -> list[tuple[str, str]]:
        split_rows = [
            row
            for row in sample_rows
            if (row.place % _CALIBRATION_INTERVAL == 0) == for_calibration
        ]
        return [
            (lang, passage)
            for _, lang, row_passages in split_rows
            for passage in row_passages
        ]

    return calibrate(
        train(get_examples(for_calibration=False), seed),
        get_examples(for_calibration=True),
        precision,
    )


def identify_language(docs_df: DataFrame, model: SubwordModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and a ``rejected`` flag, based only on each document's full text.

    Rejected predictions still report the most likely language. Null texts and texts without letters get ``und`` with
    score 0, as do all texts if the model had no training data. Ties are broken alphabetically by language.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> pa.Array:
        predictions = (
            broadcast_model.value.predict(text.decode(errors="replace"))
            for text in texts.to_pylist()
        )
        return pa.array(
            [
                (UNDETERMINED if label is None else label, score)
                for label, score in predictions
            ],
            _PREDICTION_TYPE,
        )

    predictions_df = with_struct_fields(
        docs_df,
        make_text_udf(
            docs_df.sparkSession, predict_batch, "lang_pred string, score double"
        )(utf8()),
    )
    return predictions_df.withColumn("rejected", F.col("score") < model.threshold)


def _sample_training_texts(
    labelled_df: DataFrame, max_per_language: int, max_documents: int
) -> DataFrame:
    """Return sampled text hashes with their per-language rank (``place``) and oversampling factor (``times``)."""
    hashes_df = materialize_to_scratch(labelled_df.select("lang", "draw").distinct())
    lang_window = Window.partitionBy("lang")
    # Hashes are uniformly distributed, so a text's rank can be estimated without sorting all texts in its language.
    estimated_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
    candidates_df = (
        SkewAwareLookup(hashes_df.groupBy("lang").count(), "lang")
        .join(hashes_df)
        .filter(estimated_rank <= 2 * max_per_language + 20)
    )
    limited_df = candidates_df.orderBy(estimated_rank, "lang", "draw").limit(
        max_documents
    )
    sample_df = limited_df.withColumn(
        "place", F.rank().over(lang_window.orderBy("draw"))
    ).filter(f"place <= {max_per_language}")
    oversampling_limits = [
        max_per_language / F.count("*").over(lang_window),
        max_documents / F.count("*").over(Window.partitionBy()),
    ]
    return sample_df.withColumn(
        "times", F.floor(F.least(*oversampling_limits, F.lit(_MAX_OVERSAMPLING)))
    )


def _sample_passages(number: Column) -> Column:
    def sample_passage(length: int) -> Column:
        num_offsets = F.greatest(F.length("text") - length, F.lit(0)) + 1
        return F.substring(
            "text",
            (F.pmod(F.xxhash64("draw", number, F.lit(length)), num_offsets) + 1).cast(
                "int"
            ),
            length,
        )

    return F.array(*map(sample_passage, _EXAMPLE_CHARS))
