"""Tests for the byte-level CNN and language identification."""

from collections import Counter
from math import exp
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from settlebook.llm.byte_network import PADDING, ByteNetwork
from settlebook.llm.language import (
    LanguageModel,
    TrainingConfig,
    _sample_excerpts,
    identify,
    filter_by_language,
    train,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    collect_row_counts,
    with_conflicting_columns,
)

# Synthetic languages. The first two share an alphabet and differ only in character order.
SYLLABLES = {
    "ab": ["abc", "def"],
    "ba": ["cba", "fed"],
    "el": ["λο", "γος"],
    "zh": ["漢", "字"],
}
LABELLED_SCHEMA = "text string, lang string"
FAST_TRAINING = TrainingConfig(max_texts=80, excerpt_bytes=256, steps=120)


def random_language_text(rng: Random, language: str, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rng = Random(1)
    languages = ["ab"] * 900 + ["ba", "el", "zh"] * 5
    rows = [
        (random_language_text(rng, language, 60), language) for language in languages
    ]
    return spark.createDataFrame(
        [*rows, (None, "xx"), ("123", "xx"), ("abc", None)], LABELLED_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train(labelled, FAST_TRAINING)


def test_forward_pass_matches_reference():
    rng = np.random.default_rng(2)
    widths = [1, 1, 3, 3]
    dimensions = 2
    network = ByteNetwork(3, rng, widths=(1, 3), filters=2, dimensions=dimensions)
    for weights in (network.filter_bias, network.output, network.output_bias):
        weights[:] = rng.standard_normal(weights.shape)

    def apply_filter(symbols: list[int], filter_index: int) -> float:
        inputs = [
            x
            for symbol in symbols[: widths[filter_index]]
            for x in network.embedding[symbol]
        ]
        return sum(x * network.filters[i, filter_index] for i, x in enumerate(inputs))

    windows = rng.integers(250, PADDING + 1, (6, 9))
    for window, predicted in zip(windows.tolist(), network.predict(windows)):
        pooled = (
            max(apply_filter(window[start:], i) for start in range(9 - 2))
            for i in range(4)
        )
        features = [
            max(value + bias, 0) for value, bias in zip(pooled, network.filter_bias)
        ]
        exp_logits = [
            exp(bias + sum(x * weight for x, weight in zip(features, weights)))
            for weights, bias in zip(network.output.T, network.output_bias)
        ]
        assert predicted.tolist() == pytest.approx(
            [x / sum(exp_logits) for x in exp_logits], rel=1e-4
        )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(3, rng, widths=(1, 3), filters=4, dimensions=3)
    for name in ("embedding", "filters", "filter_bias", "output", "output_bias"):
        setattr(network, name, getattr(network, name).astype(np.float64))
    windows = rng.integers(250, PADDING + 1, (5, 9))
    labels = rng.integers(0, 3, 5)

    def compute_loss() -> float:
        return -np.log(network.predict(windows)[np.arange(5), labels]).mean()

    for weights, gradient in zip(network.weights, network.gradients(windows, labels)):
        direction = rng.normal(size=weights.shape) * (gradient != 0)
        baseline_loss = compute_loss()
        weights += 1e-7 * direction
        assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
            (gradient * direction).sum(), rel=1e-3
        )
        weights -= 1e-7 * direction


def test_sample_is_bounded_and_keeps_all_rare_language_rows(labelled):
    sample = _sample_excerpts(labelled, FAST_TRAINING)
    assert Counter(sample["lang"].to_pylist()) == {"ab": 20, "ba": 5, "el": 5, "zh": 5}
    assert max(map(len, sample["excerpt"].to_pylist())) == 256


def test_identifies_language_of_unseen_texts(spark, model):
    rng, languages = Random(2), list(SYLLABLES) * 25
    docs_df = documents(
        spark,
        [
            random_language_text(rng, language, rng.randint(2, 99))
            for language in languages
        ],
    )
    rows = identify(docs_df, model).orderBy("doc_id").collect()
    assert [row.lang_pred for row in rows] == languages
    assert all(0.5 < row.score <= 1 for row in rows)


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    text = random_language_text(Random(3), "el", 50_000) + random_language_text(
        Random(3), "ba", 200_000
    )
    row = identify(documents(spark, [text]), model).first()
    assert row.lang_pred == "ba" and 0.6 < row.score < 0.8


def test_training_is_independent_of_row_order_and_partitioning(labelled, model):
    retrained = train(
        labelled.repartition(3).sortWithinPartitions(F.desc("text")), FAST_TRAINING
    )
    assert retrained.languages == model.languages == list(SYLLABLES)
    assert all(
        (a == b).all() for a, b in zip(retrained.network.weights, model.network.weights)
    )


def test_save_and_load_preserve_predictions(spark, model, tmp_path):
    docs_df = documents(
        spark, [random_language_text(Random(5), language, 3) for language in SYLLABLES]
    )
    with pytest.raises(FileNotFoundError):
        LanguageModel.load(spark, str(tmp_path))
    for original in model, LanguageModel([], None, 128):
        original.save(spark, str(tmp_path))
        loaded = LanguageModel.load(spark, str(tmp_path))
        assert collect_row_counts(identify(docs_df, loaded)) == collect_row_counts(
            identify(docs_df, original)
        )


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    texts = [None, "", "12 ?! ½ 😀", "γος", "γος", "漢字"]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None] * 6).withColumn("score", F.lit(7))
    )
    predictions_df = identify(docs_df, model)
    assert predictions_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "lang_pred",
        "score",
    ]
    prediction_counts = collect_row_counts(
        predictions_df.select("lang_pred", F.col("score") == 0)
    )
    assert prediction_counts == {("und", True): 3, ("el", False): 2, ("zh", False): 1}
    filtered_df = filter_by_language(docs_df, model, languages=["el"])
    assert filtered_df.columns == docs_df.columns and collect_row_counts(
        filtered_df
    ) == {(None, "γος", 7, *CONFLICTING_COLUMNS): 2}
    assert identify(docs_df.limit(0), model).collect() == []


def test_filters_out_mixed_language_text(spark, model):
    mixed_text = "".join(
        random_language_text(Random(4), language, 99) for language in SYLLABLES
    )
    assert filter_by_language(documents(spark, [mixed_text]), model).collect() == []


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    model = train(spark.createDataFrame([], LABELLED_SCHEMA))
    docs_df = documents(spark, ["abc", "1"])
    assert collect_row_counts(identify(docs_df, model).drop("doc_id", "text")) == {
        ("und", 0.0): 2
    }
    assert collect_row_counts(filter_by_language(docs_df, model)) == {(0, "abc"): 1}
