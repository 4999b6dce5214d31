from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    to_multiset,
    create_df,
    edge_case_documents,
    generate_text,
    write_tables,
)
from tidebook.llm import queries
from tidebook.llm.convolution import (
    FILTER_WIDTHS,
    FILTERS_PER_WIDTH,
    EncodedTexts,
    fit_network,
)
from tidebook.llm.languages import LANGUAGES, detect_languages
from tidebook.llm.quality_classifier import (
    extract_features,
    fit_quality_model,
    train_quality_model,
)
from tidebook.llm.toxicity import (
    calibrate_thresholds,
    fit_toxicity_model,
    train_toxicity_model,
)
from tidebook.llm.training import sample_labelled_texts
from tidebook.llm.words import SPLIT_ON_PUNCTUATION, split_words

parametrize_classifiers = pytest.mark.parametrize(
    "query", [queries.quality_scores, queries.toxicity_scores]
)


def held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def labelled_texts():
    """Return documents and labels. Every fourth text contains a made-up insult and is labelled toxic and low quality."""
    documents = [
        (
            100 + i,
            f"{generate_text(i, 20)} {'grobnak' if i % 4 == 0 else ''} {generate_text(-i, 9)}",
        )
        for i in range(200)
    ]
    return documents, [
        (doc_id, int(doc_id % 4 > 0), int(doc_id % 4 == 0)) for doc_id, _ in documents
    ]


@pytest.mark.parametrize(
    ("query", "label", "least_f1"),
    [
        (queries.quality_scores, "quality", 0.98),
        (queries.toxicity_scores, "toxic", 0.9),
    ],
)
def test_holdout_f1_meets_minimum_for_both_classes(
    spark, data_root, query, label, least_f1
):
    folder = str(data_root / "sf0.1")
    holdout_df = (
        query(spark, folder)
        .join(queries.read_corpus_table(spark, folder, "labels"), "doc_id")
        .where("held_out")
    )
    confusion = to_multiset(holdout_df.select("predicted", label))
    min_correct = min(confusion[0, 0], confusion[1, 1])
    n_errors = confusion[0, 1] + confusion[1, 0]
    assert 2 * min_correct / (2 * min_correct + n_errors) >= least_f1


@parametrize_classifiers
def test_scores_edge_cases_without_holdout_label_leakage(
    spark, tmp_path_factory, query
):
    documents, labels = labelled_texts()
    documents += edge_case_documents()
    labels += [
        (1, 1, 0),
        (2, None, None),
        (None, 0, 1),
        (4, 1, 0),
        (4, 0, 1),
        (5, 1, 0),
        (5, 1, 0),
        (999, 0, 1),
    ]
    flipped = [
        (doc_id, toxic, quality) if held_out(doc_id) else (doc_id, quality, toxic)
        for doc_id, quality, toxic in labels
    ]
    original_rows, flipped_rows = (
        query(
            spark,
            write_tables(
                tmp_path_factory.mktemp("tables"),
                documents=documents,
                labels=label_rows,
            ),
        ).collect()
        for label_rows in (labels, flipped)
    )
    assert to_multiset(original_rows) == to_multiset(flipped_rows)
    assert to_multiset(row[:2] for row in original_rows) == to_multiset(
        (doc_id, held_out(doc_id)) for doc_id, _ in documents
    )
    assert all(0 <= row.score <= 1 for row in original_rows)
    assert (
        len({round(row.score, 6) for row in original_rows if row.doc_id in (1, 2, 3)})
        == 1
    )


@parametrize_classifiers
@pytest.mark.parametrize(
    "documents", [edge_case_documents(), []], ids=["no labels", "no rows"]
)
def test_scores_default_to_one_half_without_labels(spark, tmp_path, query, documents):
    scores = [
        row.score
        for row in query(spark, write_tables(tmp_path, documents=documents)).collect()
    ]
    assert scores == [0.5] * len(documents)


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_always_predicts_it(label):
    texts = pa.array([generate_text(seed, 30) for seed in range(20)])
    labels = np.full(20, label)
    for model in (
        fit_quality_model(texts, labels, cost=1),
        fit_toxicity_model(texts, labels, steps=100),
    ):
        assert [
            round(score)
            for score in model.scores(pa.array(["anything", None])).to_pylist()
        ] == [label] * 2


def test_sampling_respects_limits_without_truncating_texts(spark):
    documents, labels = labelled_texts()
    tables = create_df(spark, documents * 2), create_df(spark, labels, "labels")
    assert np.bincount(
        sample_labelled_texts(*tables, "toxic", max_rows=20, max_bytes=10**6)[1]
    ).tolist() == [10, 10]
    texts = sample_labelled_texts(*tables, "toxic", max_rows=100, max_bytes=2000)[
        0
    ].to_pylist()
    assert 1500 < sum(map(len, texts)) <= 2000 and set(texts) <= {
        text for _, text in documents
    }


@pytest.mark.parametrize("train", [train_quality_model, train_toxicity_model])
@pytest.mark.parametrize(
    "bound", [{"max_rows": 200}, {"max_bytes": 100_000}], ids=["rows", "bytes"]
)
def test_scores_preserve_class_priors_after_downsampling(spark, train, bound):
    # The texts differ only in whitespace, so the model can learn only the class prior.
    documents = create_df(spark, [(i, "alike" + " " * i) for i in range(1000)])
    labels = create_df(
        spark, [(i, int(i % 10 == 0), int(i % 10 == 0)) for i in range(1000)], "labels"
    )
    assert train(documents, labels, **bound).scores(pa.array(["alike"]))[
        0
    ].as_py() == pytest.approx(0.1, abs=0.03)


def test_detects_insult_anywhere_in_long_text_without_affecting_adjacent_rows():
    documents, labels = labelled_texts()
    model = fit_toxicity_model(
        pa.array([text for _, text in documents]), np.array(labels)[:, 2], steps=200
    )
    filler = " ".join([documents[1][1]] * 3000)
    texts = [
        filler,
        f"grobnak {filler}",
        "",
        f"{filler} GROBNAK!",
        None,
        documents[1][1],
    ]
    scores = model.scores(pa.array(texts)).to_pylist()
    assert list(map(round, scores)) == [0, 1, 0, 1, 0, 0]
    assert scores == pytest.approx(
        [model.scores(pa.array([text], pa.string()))[0].as_py() for text in texts],
        abs=1e-5,
    )


def test_wide_filters_learn_word_order():
    texts = [
        f"{generate_text(i, 3, 8)} {'not nice' if i % 2 else 'nice not'} {generate_text(-i, 3, 8)}"
        for i in range(300)
    ]
    model = fit_toxicity_model(pa.array(texts[:200]), np.arange(200) % 2, steps=400)
    assert (
        model.scores(pa.array(texts[200:])).to_numpy().round() == np.arange(100) % 2
    ).mean() > 0.95


def test_logits_match_naive_convolution():
    texts = [
        generate_text(seed, length, 50)
        for seed, length in enumerate([0, 1, 2, 3, 40, 9000, 5])
    ]
    sequences = EncodedTexts.of(split_words(pa.array(texts), SPLIT_ON_PUNCTUATION))
    rng = np.random.default_rng(2)
    network = fit_network(sequences, np.arange(7) % 2, np.arange(7), steps=0)
    for layer in (
        network.table,
        network.filter_biases,
        network.output,
        network.output_bias,
    ):
        layer[:] = rng.normal(0, 0.3, layer.shape)

    def embed_word(word):
        return network.table[
            EncodedTexts.of(split_words(pa.array([word]), SPLIT_ON_PUNCTUATION)).probes[
                0
            ]
        ].sum(axis=0)

    embeddings = {word: embed_word(word) for word in set(" ".join(texts).split())}
    expected = []
    for words in map(str.split, texts):
        padded = np.array(
            [embeddings[word] for word in words]
            + [np.zeros(network.table.shape[1])] * 3
        )
        logit = network.output_bias[0]
        for filter_index, width in enumerate(
            np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
        ):
            windows = (
                padded[start : start + width].ravel() for start in range(len(words) + 1)
            )
            max_response = max(
                window @ network.filters[filter_index, : len(window)]
                for window in windows
            )
            logit += network.output[filter_index] * max(
                max_response + network.filter_biases[filter_index], 0
            )
        expected.append(logit)
    assert network.logits(sequences) == pytest.approx(expected, abs=1e-4)


def noisy_examples():
    """Return texts from two overlapping vocabularies and their labels, with every seventh label flipped."""
    texts = pa.array(
        [generate_text(seed, 12, 8 + 8 * (seed % 2)) for seed in range(50)]
    )
    return texts, np.array([seed % 2 ^ (seed % 7 == 0) for seed in range(50)])


def test_log_count_ratios_and_svm_weights_match_reference():
    (texts, labels), cost = noisy_examples(), 0.5
    model = fit_quality_model(texts, labels, cost)
    feature_sets = [set(row.tolist()) for row in extract_features(texts)]

    def compute_log_count_ratio(feature):
        counts = [
            sum(
                feature in row
                for row, label in zip(feature_sets, labels)
                if label == class_id
            )
            for class_id in (0, 1)
        ]
        neg_rate, pos_rate = (
            count / (sum(labels == class_id) + 1) + 2 / (len(labels) + 2)
            for class_id, count in enumerate(counts)
        )
        return math.log(pos_rate / neg_rate) if sum(counts) > 1 else 0

    ratios = {
        feature: compute_log_count_ratio(feature)
        for feature in set().union(*feature_sets)
    }
    assert model.ratios[list(ratios)] == pytest.approx(list(ratios.values()), abs=1e-5)

    scaled = np.array(
        [
            [value * (feature in row) for feature, value in ratios.items()]
            for row in feature_sets
        ]
    )
    vectors = np.column_stack(
        [
            scaled / np.maximum(np.linalg.norm(scaled, axis=1), 1)[:, None],
            np.ones(len(feature_sets)),
        ]
    )
    signed = vectors * (2 * labels - 1)[:, None]
    multipliers = np.zeros(len(feature_sets))
    gram = signed @ signed.T
    for _ in range(20_000):
        multipliers = np.clip(
            multipliers + (1 - gram @ multipliers) / np.trace(gram), 0, cost
        )
    dual_optimum = multipliers.sum() - multipliers @ gram @ multipliers / 2
    weights = np.append(model.weights[list(ratios)], model.bias)
    primal = weights @ weights / 2 + cost * np.maximum(1 - signed @ weights, 0).sum()
    assert model.converged and dual_optimum <= primal <= 1.02 * dual_optimum
    assert weights == pytest.approx(multipliers @ signed, abs=0.05)


def test_fit_reports_non_convergence(caplog):
    assert not fit_quality_model(*noisy_examples(), cost=4, max_epochs=1).converged
    assert "not converged" in caplog.text


def test_gradients_match_finite_differences():
    texts = EncodedTexts.of(
        split_words(
            pa.array([generate_text(seed, 12) for seed in range(6)]),
            SPLIT_ON_PUNCTUATION,
        )
    )
    labels = np.arange(6) % 2
    rng = np.random.default_rng(1)
    network = fit_network(texts, labels, np.arange(6), steps=0)
    network.table[:] = rng.normal(0, 0.3, network.table.shape)
    network.output[:] = rng.normal(0, 0.3, network.output.shape)
    row_indices, gradients = network.gradients(texts, labels)
    embedding_gradient = np.zeros(network.table.shape)
    np.add.at(embedding_gradient, row_indices, gradients.table)

    for layer, gradient in zip(network, gradients._replace(table=embedding_gradient)):
        max_index, losses = np.abs(gradient).argmax(), []
        for delta in (1e-3, -2e-3):
            layer.flat[max_index] += delta
            losses.append(
                np.logaddexp(0, (1 - 2 * labels) * network.logits(texts)).sum()
            )
        layer.flat[max_index] += 1e-3
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(
            gradient.flat[max_index], rel=0.02
        )


def test_calibrates_thresholds_per_language():
    texts = pa.array(
        [
            "The end of it",
            "Das ist nicht so",
            "Pour les uns et",
            "Por los que y",
            "zzz",
            None,
        ]
    )
    detected_ids = detect_languages(split_words(texts, SPLIT_ON_PUNCTUATION))
    assert [LANGUAGES[language_id] for language_id in detected_ids] == [
        "en",
        "de",
        "fr",
        "es",
        "unknown",
        "unknown",
    ]

    labels = np.arange(4000) % 2
    languages = 1 + np.arange(4000) // 2000
    thresholds = calibrate_thresholds(
        4 * labels - 2 + np.where(languages == 1, 3.0, -1.0), labels, languages
    )
    assert thresholds[1:3] == pytest.approx([3, -1], abs=0.1)
    assert -1 < thresholds[0] == thresholds[3] < 3
