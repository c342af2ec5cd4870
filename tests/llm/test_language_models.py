"""Tests comparing the unigram model with reference counts, and context mixing with a bit-by-bit reference coder."""

import math
import random
import string
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cardsieve.llm import context_mixing as mixing
from cardsieve.llm import word_contexts
from cardsieve.llm.context_counts import Logits, sum_counts_by_key
from cardsieve.llm.context_mixing import (
    ContextMixer,
    Contexts,
    Predictions,
    compute_code_lengths,
)
from cardsieve.llm.jobs import language_model_scores
from cardsieve.llm.unigrams import compute_unigram_scores
from tests.llm.corpus import (
    document,
    read_input_rows,
    make_edge_case_documents,
    generate_text,
    collect_records,
    table,
    to_sorted_tuples,
    split_words,
    write_corpus,
)

TRAINING_TEXTS = ["The cat sat on the mat.\nThé cat ran", "a rat sat", ""]


@pytest.fixture(scope="module")
def mixer(spark):
    return ContextMixer.fit(
        table(spark, [document(0, text) for text in TRAINING_TEXTS])
    )


@pytest.fixture(scope="module")
def bundle() -> pa.RecordBatch:
    """Return a full bundle of random synthetic words, the amount of text a task encodes at once."""
    rng = random.Random(0)
    words = ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(20_000)]
    texts = [
        " ".join(rng.choices(words, k=512)) for _ in range(mixing.BUNDLE_BYTES // 4096)
    ]
    return pa.record_batch({"text": texts})


def measure_peak_memory(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def iter_bit_contexts(text: str):
    """Yield (bit, bit offset, position in word, contexts) for each bit of the text and its end marker."""
    data = b"\xff" * 8 + text.encode().lower() + b"\xff"
    for offset in range(8, len(data)):
        word_position = next(
            (lookback for lookback in range(1, 5) if data[offset - lookback] <= 0x20), 5
        )
        word_context_len = next(
            (
                lookback
                for lookback in range(1, offset)
                if data[offset - lookback] <= 0x20
            ),
            offset,
        )
        contexts = list(
            enumerate(
                data[offset - length : offset]
                for length in (*Contexts().orders, word_context_len)
            )
        )
        for bit_index, bit in enumerate(bits := f"{data[offset]:08b}"):
            yield int(bit), 8 * (offset - 8) + bit_index, word_position, [
                (*context, bits[:bit_index]) for context in contexts
            ]


def plain_code_length(text: str) -> float:
    training_bits = (
        bit
        for training_text in TRAINING_TEXTS
        for bit in iter_bit_contexts(training_text)
    )
    counts = Counter(
        (context, bit) for bit, *_, contexts in training_bits for context in contexts
    )
    weights = np.full((mixing.GATES, 8, 4), 0.25)
    map_weights = np.zeros(2)
    knots = np.array(mixing.MAP_KNOTS)
    weight_grads = 0 * weights
    map_grads = 0 * map_weights
    total_bits = 0.0
    for bit, bit_offset, word_position, contexts in iter_bit_contexts(text):
        if bit_offset % (8 * mixing.STRETCH_BYTES) == 0:
            weights += np.clip(mixing.MIXER_RATE * weight_grads, -0.05, 0.05)
            map_weights += np.clip(mixing.MAP_RATE * map_grads, -0.05, 0.05)
            weight_grads = 0 * weights
            map_grads = 0 * map_weights
        inputs = (
            np.round(
                [
                    16
                    * math.log((counts[context, 1] + 0.4) / (counts[context, 0] + 0.4))
                    for context in contexts
                ]
            )
            / 16
        )
        gate = word_position // 2, bit_offset % 8
        mixed_logit = weights[gate] @ inputs
        clipped_logits = np.clip(mixed_logit, -knots, knots)
        prob_one = 1 / (1 + math.exp(-mixed_logit - map_weights @ clipped_logits))
        total_bits -= math.log2(prob_one if bit else 1 - prob_one)
        weight_grads[gate] += (bit - prob_one) * inputs
        map_grads += (bit - prob_one) * clipped_logits
    return total_bits


def compute_reference_word_scores(
    rows: list[dict], training_rows: list[dict]
) -> list[tuple]:
    counts = Counter(
        token
        for row in training_rows
        for token in [*split_words(row["text"], lower=True), None]
    )
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    scores = []
    for row in rows:
        token_counts = [
            counts[token] for token in [*split_words(row["text"], lower=True), None]
        ]
        score = sum(math.log10((count + 0.1) / denominator) for count in token_counts)
        scores.append(
            (len(token_counts), sum(map(bool, token_counts)), counts.total(), score)
        )
    return sorted(scores)


def test_code_lengths_match_bitwise_reference(mixer):
    texts = [
        "",
        "The cat sat",
        "the rat ran on the mat. " * 40,
        "x" * 127,
        "x" * 128,
        generate_text(1, 70),
    ] * 9
    actual = compute_code_lengths(
        pa.array(texts), Predictions(mixer.contexts, mixer.logits)
    )
    assert actual.tolist() == pytest.approx(
        list(map(plain_code_length, texts[:6])) * 9, rel=1e-5
    )


def test_score_is_independent_of_unrelated_context_count(spark):
    # The synthetic random letters share no contexts with the digits, except those from the common prefix.
    rng = random.Random(0)
    noise = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=600_000))
    digits_doc = document(1, "........" + "".join(rng.choices("0123456789", k=500)))
    small_model, large_model = (
        ContextMixer.fit(
            table(spark, [digits_doc, document(2, f"........{noise[:size]}")])
        )
        for size in (9, len(noise))
    )
    assert to_sorted_tuples(
        large_model.score(table(spark, [digits_doc])), "bits"
    ) == to_sorted_tuples(small_model.score(table(spark, [digits_doc])), "bits")


@pytest.mark.parametrize("common_cells", [0, 2_000])
def test_splitting_out_rare_contexts_preserves_scores(spark, common_cells):
    docs_df = table(spark, make_edge_case_documents())
    training_df = table(spark, make_edge_case_documents()[:12])
    unsplit_model = ContextMixer.fit(training_df)
    split_model = ContextMixer.fit(training_df, common_cells=common_cells)
    assert unsplit_model.rare is None and len(split_model.logits.cells) <= max(
        common_cells, 1
    ) < len(unsplit_model.logits.cells)
    actual, expected = (
        sorted(to_sorted_tuples(model.score(docs_df), "n_bytes", "bits"))
        for model in (split_model, unsplit_model)
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-6)


def test_bundle_fetches_each_rare_cell_once_and_preserves_duplicate_rows(
    spark, monkeypatch
):
    split_model = ContextMixer.fit(
        table(spark, [document(0, text) for text in TRAINING_TEXTS]), common_cells=0
    )
    original_entries_for = mixing.ContextTable.entries_for
    fetched_cells = []
    text = "The cat sat on the mat."

    def spy_entries_for(*args):
        entries_df = original_entries_for(*args)
        fetched_cells.extend(
            cell
            for row in entries_df.collect()
            for cell in np.frombuffer(row.entries, np.uint64)[::2]
        )
        return entries_df

    monkeypatch.setattr(mixing, "shuffle_width", lambda _: 1)
    monkeypatch.setattr(mixing.ContextTable, "entries_for", spy_entries_for)
    bits = [
        row.bits
        for row in split_model.score(
            table(spark, [document(i // 2, text) for i in range(100)])
        ).collect()
    ]
    assert bits == pytest.approx([plain_code_length(text)] * 100, rel=1e-5)
    assert (
        0
        < len(fetched_cells)
        == len(set(fetched_cells))
        <= split_model.contexts.n_predictors * (len(text) + 1)
    )


def test_context_lookups_are_batched_across_steps(mixer, monkeypatch):
    original_nearest = Logits._nearest
    lookups = []
    text = "the rat ran on the mat. " * 2_000
    monkeypatch.setattr(
        Logits, "_nearest", lambda *args: lookups.append(1) or original_nearest(*args)
    )
    compute_code_lengths(pa.array([text]), Predictions(mixer.contexts, mixer.logits))
    assert len(lookups) < len(text) / mixing.STRETCH_BYTES


def test_encoding_peak_memory_is_under_eight_times_bundle_size(mixer, bundle):
    schema = pa.schema({"n_bytes": pa.int64(), "bits": pa.float64()})
    peak_bytes = measure_peak_memory(
        lambda: list(
            mixing._add_code_lengths(
                [bundle], Predictions(mixer.contexts, mixer.logits), schema
            )
        )
    )
    assert peak_bytes < 8 * mixing.BUNDLE_BYTES


def test_peak_memory_is_bounded_for_unique_words():
    text = " ".join(f"{number:019}" for number in range(100_000))
    assert measure_peak_memory(
        lambda: word_contexts.Words(pa.array([text]))
    ) < 12 * len(text)


def test_cells_are_independent_of_hash_chunk_size(monkeypatch):
    texts = pa.array(
        ["", "\n", *TRAINING_TEXTS, "x" * 300, generate_text(1, 70), "y" * 50]
    )
    expected = np.take(*word_contexts.Words(texts).cells_by_byte(0))
    monkeypatch.setattr(word_contexts, "HASHED_LETTERS", 7)
    assert np.array_equal(
        np.take(*word_contexts.Words(texts).cells_by_byte(0)), expected
    )


def test_repeated_words_are_hashed_once():
    cells, cell_indices = word_contexts.Words(
        pa.array(["a cat sat " * 1_000])
    ).cells_by_byte(0)
    assert len(cells) < 20 and len(cell_indices) == 10_001


@pytest.mark.parametrize("orders", [(2, 3, 5), (1, 7)])
def test_counts_are_independent_of_chunk_size(orders, monkeypatch):
    texts = [
        "",
        " ",
        "\n\n",
        "a\x00b\tc ",
        *TRAINING_TEXTS,
        "x" * 300,
        generate_text(1, 70),
        "",
    ]

    def compute_counts() -> tuple[np.ndarray, np.ndarray]:
        partial_counts = mixing._iter_cell_counts(
            [pa.record_batch({"text": texts})], Contexts(orders)
        )
        return sum_counts_by_key(*map(np.concatenate, zip(*partial_counts)))

    expected = compute_counts()
    monkeypatch.setattr(mixing, "COUNTED_BYTES", 1)
    monkeypatch.setattr(mixing, "HELD_WINDOWS", 20)
    assert all(map(np.array_equal, compute_counts(), expected))
    assert expected[1].sum() == (len(orders) + 1) * sum(
        len(text.encode()) + 1 for text in texts
    )


@pytest.mark.parametrize("length", [8, 300])
def test_long_word_prefix_predicts_suffix(spark, length):
    seen_word, other_word, unseen_word = (
        f"{first}{'m' * length}{last}" for first, last in ("ax", "by", "ay")
    )
    model = ContextMixer.fit(
        table(spark, [document(0, seen_word), document(1, other_word)] * 20)
    )
    bits = compute_code_lengths(
        pa.array([seen_word, unseen_word]), Predictions(model.contexts, model.logits)
    )
    assert bits[0] + 1 < bits[1]


def test_held_out_text_compresses_and_shuffled_text_does_not(spark, small, tmp_path):
    def is_held_out(doc_id: int | None) -> bool:
        return doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 == 0

    sample_rows = read_input_rows(small)
    shuffled_id = next(filter(is_held_out, range(10_000, 11_000)))
    longest_text = max((row["text"] for row in sample_rows), key=len)
    rows = [
        *sample_rows,
        *make_edge_case_documents(),
        document(shuffled_id, "".join(random.Random(0).sample(longest_text, 3_000))),
    ]
    actual = collect_records(language_model_scores(spark, write_corpus(tmp_path, rows)))
    expected = compute_reference_word_scores(
        rows, [row for row in rows if not is_held_out(row["doc_id"])]
    )
    np.testing.assert_allclose(
        sorted(
            to_sorted_tuples(
                actual, "n_tokens", "n_known", "train_tokens", "base_score"
            )
        ),
        expected,
    )
    assert all(
        row["held_out"] == is_held_out(row["doc_id"]) and row["score"] < 0
        for row in actual
    )
    bits_per_byte = {row["doc_id"]: row["bits_per_byte"] for row in actual}
    assert (
        np.median(
            [
                bits_per_byte[row["doc_id"]]
                for row in sample_rows
                if is_held_out(row["doc_id"])
            ]
        )
        < 2.7
    )
    assert bits_per_byte[shuffled_id] > 4.5


@pytest.mark.parametrize("learned", [0, 12])
def test_splitting_out_rare_words_preserves_scores(spark, learned):
    rows = make_edge_case_documents()
    scores_df = compute_unigram_scores(
        table(spark, rows), table(spark, rows[:learned]), common_words=100
    ).drop("key")
    np.testing.assert_allclose(
        sorted(to_sorted_tuples(scores_df)),
        compute_reference_word_scores(rows, rows[:learned]),
        atol=1e-9,
    )
