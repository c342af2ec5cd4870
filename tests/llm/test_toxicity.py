"""Tests for the toxicity classifier, including evaluation on held-out documents. The insults here are synthetic."""

import random
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cardsieve.llm.jobs import toxicity_scores
from cardsieve.llm.toxicity import NGrams, fit_classifier, log_count_ratios, score_texts
from cardsieve.sources import workspace
from tests.llm.corpus import (
    document,
    read_input_rows,
    make_edge_case_documents,
    generate_text,
    table,
    to_sorted_tuples,
    write_corpus,
)
from tests.support import frame


def test_ngrams_are_deduplicated_per_text():
    texts = ["Éa éa\néa", "", "x", generate_text(1, 50_000), "😀😀😀😀 abcdefg"]
    text_indices, hashes = NGrams(bits=48).present(pa.array(texts))
    for i, text in enumerate(texts):
        padded = f" {text} ".lower().replace("\n", " ")
        expected_ngrams = {
            padded[start : start + size]
            for size in range(3, 7)
            for start in range(len(padded) - size + 1)
        }
        assert (
            len(set(hashes[text_indices == i]))
            == (text_indices == i).sum()
            == len(expected_ngrams)
        )


def test_keeps_only_significant_log_count_ratios():
    hashes, ratios = log_count_ratios(
        np.array([[1_000, 0, 0, 42], [1_000, 40, 2, 0]]), 3
    )
    assert (hashes.tolist(), ratios.tolist()) == (
        [1, 3],
        pytest.approx([np.log(41), -np.log(43)]),
    )


def test_rare_insult_keeps_positive_weight_among_more_frequent_ngrams(spark):
    # Synthetic random letters give each class about ten thousand class-specific n-grams.
    toxic_text, clean_text = (
        "".join(random.Random(seed).choices(string.ascii_lowercase, k=4_000))
        for seed in (0, 1)
    )
    examples = [
        {"text": f"{toxic_text} {i}" + " grawlix" * (i < 10), "label": "1"}
        for i in range(30)
    ]
    examples += [{"text": f"{clean_text} {i}", "label": "0"} for i in range(30)]
    model = fit_classifier(table(spark, examples))
    _, insult_hashes = model.ngrams.present(pa.array(["grawlix"]))
    assert (
        len(model.hashes) > 25_000
        and model.weights[np.isin(model.hashes, insult_hashes)].sum() > 0
    )
    assert np.isin(insult_hashes, model.hashes).mean() > 0.8


def test_classifies_held_out_documents_without_label_leakage(spark, medium, tmp_path):
    scores = frame(toxicity_scores(spark, medium), "doc_id")
    labels = read_input_rows(medium, "labels")
    held_out_labels = {
        row["doc_id"]: row["toxic"]
        for row in labels
        if zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0
    }
    toxic, clean = (
        scores.loc[
            [doc_id for doc_id in held_out_labels if held_out_labels[doc_id] == label]
        ]
        for label in (1, 0)
    )
    assert toxic.held_out.all() and scores.predicted.eq(scores.score >= 0.5).all()
    assert (toxic.score.to_numpy()[:, None] > clean.score.to_numpy()).mean() > 0.8
    assert toxic.predicted.mean() >= 0.5 and clean.predicted.mean() < 0.1

    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (row["doc_id"] in held_out_labels)}
        for row in labels
    ]
    data_folder = write_corpus(
        tmp_path,
        read_input_rows(medium)[::-1],
        labels=pa.Table.from_pylist(flipped_labels),
    )
    np.testing.assert_allclose(
        frame(toxicity_scores(spark, data_folder), "doc_id").score, scores.score
    )


def test_detects_insult_at_end_of_long_text(spark):
    examples = [
        {
            "text": generate_text(i, 40) + " you grawlix" * (i < 15),
            "label": str(int(i < 15)),
        }
        for i in range(90)
    ]
    examples += [
        {"text": None, "label": "0"},
        {"text": "grawlix", "label": None},
        {"text": "grawlix", "label": "7"},
    ]
    rows = [
        *make_edge_case_documents(),
        document(1, generate_text(200, 30_000) + " You GRAWLIX"),
    ]
    scores = to_sorted_tuples(
        score_texts(table(spark, rows), fit_classifier(table(spark, examples)))
    )
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert [doc_id for doc_id, score in scores if score >= 0.5] == [1]


def test_single_class_training_gives_constant_score(spark):
    model = fit_classifier(table(spark, [{"text": "fine", "label": "0"}] * 3))
    assert to_sorted_tuples(
        score_texts(table(spark, [document(1, "fine")]), model)
    ) == [(1, pytest.approx(1 / 3))]


def test_fit_converges_and_writes_less_than_input_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    # Synthetic random letters produce more significant n-grams than a 16-bit index can address.
    class_texts = [
        "".join(random.Random(seed).choices(string.ascii_lowercase, k=15_000))
        for seed in (0, 1)
    ]
    labels = np.arange(60) % 3 // 2
    texts = [
        class_texts[label][20 * i :] if i else "" for i, label in enumerate(labels)
    ]
    model = fit_classifier(
        table(
            spark,
            [{"text": text, "label": str(label)} for text, label in zip(texts, labels)],
        )
    )
    stored_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert len(model.hashes) > 1 << 16 and 0 < stored_bytes < sum(map(len, texts))

    text_indices, hashes = model.ngrams.present(pa.array(texts))
    counts = np.array(
        [
            np.bincount(hashes[labels[text_indices] == label], minlength=1 << 21)
            for label in (0, 1)
        ]
    )
    ratios = log_count_ratios(counts, 3)[1]
    feature_matrix = np.array(
        [np.isin(model.hashes, hashes[text_indices == i]) for i in range(len(texts))]
    )
    errors = (
        1 / (1 + np.exp(-model.intercept - feature_matrix @ model.weights)) - labels
    ) * (1 + labels)
    np.testing.assert_allclose(
        10 * model.weights / ratios,
        -errors @ feature_matrix * ratios,
        rtol=1e-2,
        atol=1e-5,
    )
    assert errors.sum() == pytest.approx(0, abs=1e-5)
