"""Test byte network training and full-text classification on synthetic languages."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfcast.llm.byte_network import ByteNetwork
from shelfcast.llm.language import (
    Training,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.llm.support import make_documents
from tests.support import frame, get_physical_plan, collect_sorted_rows

LABELLED_TEXT_SCHEMA = "text string, lang string"
FAST_TRAINING_CONFIG = Training(max_examples=150, steps=300)

# The first two languages share an alphabet, so only letter order distinguishes them.
SYLLABLES = {
    "open": ["ka", "to", "mi", "su"],
    "shut": ["akk", "ott", "imm", "uss"],
    "far": "語本日",
}


def generate_text(language: str, num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    counts = {"open": 3000, "shut": 60, "far": 10}
    rows = [
        (generate_text(lang, 20, seed), lang)
        for lang in counts
        for seed in range(counts[lang])
    ]
    edge_cases = [
        (None, "none"),
        ("", "none"),
        ("12 34", "digits"),
        (generate_text("far", 9, 0), None),
    ]
    return frame(spark, LABELLED_TEXT_SCHEMA, rows + edge_cases + rows[:1] * 2000)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, FAST_TRAINING_CONFIG)


def test_classifies_held_out_texts_including_rare_languages(spark, model):
    assert model.languages == ("far", "open", "shut")
    rows = [
        (generate_text(lang, 1 + n, 9000 + n), lang)
        for lang in SYLLABLES
        for n in range(60)
    ]
    predictions_df = identify_languages(frame(spark, LABELLED_TEXT_SCHEMA, rows), model)
    assert (
        predictions_df.filter("lang = lang_pred AND score BETWEEN 0.5 AND 1").count()
        >= 178
    )
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_model_does_not_depend_on_partitioning(labelled, model, no_broadcasts):
    retrained = fit_language_model(labelled.repartition(3), FAST_TRAINING_CONFIG)
    for weights, retrained_weights in zip(
        model.network.parameters, retrained.network.parameters, strict=True
    ):
        np.testing.assert_array_equal(weights, retrained_weights)


def test_very_long_text_is_classified_without_truncation(model):
    text = generate_text("open", 60_000, 1) + " " + generate_text("shut", 120_000, 2)
    prediction = model.predict(pa.array(["ka", text, "語"])).to_pylist()[1]
    assert prediction == {"language": "shut", "score": pytest.approx(0.75, abs=0.02)}


def test_handles_edge_case_texts_and_column_name_collisions(spark, model):
    mixed_text = " ".join(generate_text(lang, 300, 1) for lang in SYLLABLES)
    texts = [
        None,
        "",
        "12 – 34 …",
        generate_text("open", 9, 1),
        generate_text("far", 9, 1),
        mixed_text,
    ]
    docs_df = make_documents(spark, texts).withColumns(
        {"score": F.lit("x"), "prediction": F.lit(1)}
    )
    docs_df = docs_df.union(docs_df.filter("doc_id = 3"))
    predictions = collect_sorted_rows(
        identify_languages(docs_df, model), "doc_id", "lang_pred", "score"
    )
    assert predictions[:3] == [(id_, "und", 0.0) for id_ in range(3)]
    assert predictions[3] == predictions[4]
    filtered_rows = collect_sorted_rows(filter_by_language(docs_df, model).drop("text"))
    assert filtered_rows == [(3, "x", 1), (3, "x", 1), (4, "x", 1)]
    assert collect_sorted_rows(
        filter_by_language(docs_df, model, ["far"]), "doc_id"
    ) == [(4,)]


def test_empty_training_set_predicts_undetermined(spark, model):
    empty_df = frame(spark, LABELLED_TEXT_SCHEMA, [])
    assert identify_languages(empty_df, model).collect() == []
    untrained_model = fit_language_model(empty_df)
    docs_df = make_documents(spark, ["word"])
    assert collect_sorted_rows(identify_languages(docs_df, untrained_model)) == [
        (0, "word", "und", 0.0)
    ]
    assert filter_by_language(docs_df, untrained_model).collect() == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        [rng.normal(size=(width, 256, 2)) for width in (1, 3)],
        *(rng.normal(size=shape) for shape in (4, (4, 3), 3)),
    )
    windows = rng.integers(5, size=(6, 9), dtype=np.uint8)
    labels = np.arange(6) % 3

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for weights, gradient in zip(
        network.parameters, network.gradients(windows, labels)
    ):
        step = 1e-7 * rng.normal(size=weights.shape)
        loss_before = compute_loss()
        weights += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
