"""Tests for the byte network's numerical correctness and its accuracy on held-out documents."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from orderlapse.llm import queries
from orderlapse.llm.byte_network import (
    WINDOW_OVERLAP,
    MAX_FILTER_WIDTH,
    ByteNetwork,
    split_into_windows,
    init_network,
)
from orderlapse.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.compare import values
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    get_executed_plan,
    generate_text,
    read_table_rows,
)

WINDOWS = split_into_windows([generate_text(1, 60, "fr").encode(), b"tiny"])[0]


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(n, 40, language), language)
        for n in range(30)
        for language in SYLLABLES
    ]
    edge_cases = [(None, "xx"), ("123", "yy"), ("no label", None)]
    return spark.createDataFrame(rows + edge_cases, "text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, steps=120)


@pytest.fixture
def network():
    return ByteNetwork(
        *(w.astype(float) for w in init_network(2, 3, np.random.default_rng(0)))
    )


def test_predictions_match_naive_convolution(network):
    for window, actual in zip(WINDOWS, network.predict(WINDOWS)):
        embedded = network.embedding[[*window, *b" " * WINDOW_OVERLAP]]
        inputs = np.array(
            [embedded[i : i + MAX_FILTER_WIDTH].ravel() for i in range(len(window))]
        )
        feature_maps = inputs @ network.filters
        hidden = np.maximum(np.max(feature_maps, axis=0) + network.filter_bias, 0)
        exp_logits = np.exp(hidden @ network.output + network.output_bias)
        assert actual == pytest.approx(exp_logits / exp_logits.sum())


def test_gradients_match_finite_differences(network):
    labels = np.arange(len(WINDOWS)) % 3

    def compute_loss():
        return -np.log(network.predict(WINDOWS)[np.arange(len(labels)), labels]).mean()

    for weights, gradient in zip(network, network.gradients(WINDOWS, labels)):
        for i in np.argsort(-abs(gradient), axis=None)[:3]:
            base_loss = compute_loss()
            weights.flat[i] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient.flat[i], rel=1e-3
            )
            weights.flat[i] -= 1e-7


def test_classifies_held_out_documents_accurately(spark, sample_folder):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_table_rows(sample_folder, "documents")
    }
    rows = queries.document_languages(spark, sample_folder).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and 0.15 < len(is_correct) / len(rows) < 0.25
    assert np.mean(is_correct) > 0.97
    assert all(0 <= row.score <= 1 for row in rows)


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    mostly_german = f"{generate_text(1, 2000)} {generate_text(2, 30_000, 'de')}"
    texts = [
        None,
        "",
        "12 + 3 ½ €",
        mostly_german,
        generate_text(99, 9, "fr"),
        generate_text(99, 9, "fr"),
    ]
    df = documents(spark, texts).withColumns({"score": lit("old"), "_guess": lit(1)})
    result = identify_languages(df, model)
    rows = result.orderBy("doc_id").collect()
    assert model.languages == ("de", "en", "fr")
    assert [row.lang_pred for row in rows] == ["und", "und", "und", "de", "fr", "fr"]
    assert [row.score > 0.8 for row in rows] == [False] * 3 + [True] * 3
    assert result.columns == [*df.columns, "lang_pred"]
    assert "Exchange" not in get_executed_plan(result)


def test_filter_drops_other_language_mixed_and_non_alphabetic_texts(spark, model):
    mixed_text = " ".join(generate_text(5, 200, language) for language in SYLLABLES)
    df = documents(
        spark,
        [generate_text(50, 50), generate_text(51, 50, "de"), mixed_text, None, "42"],
    )
    df = df.withColumns({"score": lit("mine"), "row": lit(1)})
    assert values(filter_by_language(df, model), "doc_id", "score") == [
        (0, "mine"),
        (1, "mine"),
    ]
    assert values(filter_by_language(df, model, languages=["de"]), "doc_id") == [1]


def test_model_is_independent_of_partitioning(labelled):
    first, second = (
        fit_language_model(labelled.repartition(n), 30, steps=5) for n in (1, 5)
    )
    assert all(map(np.array_equal, first.network, second.network))


def test_empty_training_set_predicts_undetermined(spark, labelled, model):
    untrained_model = fit_language_model(labelled.limit(0))
    result = identify_languages(documents(spark, ["words"]), untrained_model)
    assert values(result, "lang_pred", "score") == [("und", 0.0)]
    assert filter_by_language(documents(spark, ["words"]), untrained_model).count() == 0
    assert identify_languages(documents(spark, []), model).count() == 0
