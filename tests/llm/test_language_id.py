"""Tests for language identification, evaluated on held-out texts."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import collect_rows
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, collect_results
from upswell.llm.language_id import fit_language_model, identify_language
from upswell.llm.queries import predicted_languages
from upswell.llm.recipe import read_table

# Synthetic languages that share half their syllables, so that very short texts are ambiguous.
SYLLABLES = {
    "aa": "ka lo mi ta re su",
    "bb": "ka lo mi ön üb ße",
    "cc": "ka lo mi жа ры но",
}


def random_sentence(lang, seed, num_words):
    rng = Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=2)) for _ in range(num_words)
    )


def labelled(spark, rows):
    return make_df(spark, "text string, lang string", rows)


@pytest.fixture(scope="module")
def training_rows():
    rows = [
        (random_sentence(lang, seed, 40), lang)
        for lang in SYLLABLES
        for seed in range(200)
    ]
    return [
        *rows,
        (None, "aa"),
        ("123", "digits"),
        ("unlabelled", None),
        *[rows[0]] * 500,
    ]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return fit_language_model(labelled(spark, training_rows))


def test_predicts_language_of_unseen_texts(model):
    assert model.labels == tuple(SYLLABLES)
    for lang in SYLLABLES:
        assert {
            model.predict(random_sentence(lang, f"new{i}", 15))[0] for i in range(100)
        } == {lang}


def test_scores_are_calibrated_and_rejection_improves_precision(model):
    examples = [
        (lang, random_sentence(lang, f"short{i}", 1 + i % 3))
        for lang in SYLLABLES
        for i in range(500)
    ]
    outcomes = [
        (predicted == lang, score)
        for lang, text in examples
        for predicted, score in [model.predict(text)]
    ]
    accuracy, confidence = (sum(column) / len(outcomes) for column in zip(*outcomes))
    accepted = [
        is_correct for is_correct, score in outcomes if score >= model.threshold
    ]
    assert abs(accuracy - confidence) < 0.05
    assert accuracy < sum(accepted) / len(accepted)
    assert model.predict("καλημέρα κόσμε και όλοι οι άνθρωποι")[1] < model.threshold


def test_prediction_uses_full_text(model):
    assert (
        model.predict(
            random_sentence("aa", 0, 20_000) + " " + random_sentence("bb", 0, 60_000)
        )[0]
        == "bb"
    )


def test_training_is_independent_of_row_order_and_partitioning(
    spark, training_rows, model
):
    retrained_model = fit_language_model(
        labelled(spark, training_rows[::-1]).repartition(5)
    )
    assert (
        retrained_model.embeddings == model.embeddings
    ).all() and retrained_model.threshold == model.threshold


def test_handles_edge_case_rows(spark, model):
    rows = [*EDGE_CASE_ROWS, (20, "12 + 3 = 😀 ́", "a")]
    predictions = collect_results(
        identify_language(make_documents_df(spark, rows), model),
        "text",
        "lang_pred",
        "score",
        "rejected",
    )
    assert len(predictions) == len(rows)
    for text, lang, score, rejected in predictions:
        if any(map(str.isalpha, text or "")):
            assert lang in SYLLABLES and 0 < score <= 1
        else:
            assert (lang, score, rejected) == ("und", 0, True)
    assert identify_language(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([("only one", "en")], ("en", 1))]
)
def test_handles_empty_or_single_row_training_set(spark, rows, expected):
    predictions_df = identify_language(
        labelled(spark, [("text", None)]), fit_language_model(labelled(spark, rows))
    )
    assert collect_rows(predictions_df, "lang_pred", "score") == [expected]


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    held_out_df = predicted_languages(spark, sample_dir).filter("held_out")
    eval_df = held_out_df.join(read_table(spark, sample_dir, "documents"), "doc_id")
    count, accuracy = eval_df.agg(
        F.count("*"), F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
    ).first()
    assert count > 200 and accuracy > 0.97
