"""A linear text classifier on character n-grams scaled by naive Bayes log-count ratios (Wang and Manning, 2012).

The ratios and weights are fitted on all labelled texts. The model has at most one weight per hash and is shipped to
the executors for scoring.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.batches import (
    rows_to_batch,
    rebatch_by_bytes,
    count_cells,
    build_output_schemas,
)
from cardsieve.llm.frames import text_or_empty
from cardsieve.llm.set_regression import SETS_SCHEMA, fit_logistic_regression, pack_sets
from cardsieve.sources.workspace import materialize_to_parquet

BLOCK_BYTES = 1 << 16
PACKED_BYTES = 1 << 18
SLICE_SIZE = 1 << 17

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class NGrams:
    """Hashes n-grams of ``shortest`` to ``longest`` characters from lowercased, space-padded text to ``bits`` bits."""

    shortest: int = 3
    longest: int = 6
    bits: int = 21

    def present(
        self, texts: pa.Array, hash_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (row index, n-gram hash) pairs, optionally filtered by ``hash_mask``."""
        padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        row_indices = np.arange(len(padded), dtype=np.int32).repeat(
            list(map(len, padded))
        )
        # Overlapping slices keep the intermediate arrays small regardless of text length.
        slices = (
            slice(start, start + SLICE_SIZE + self.longest)
            for start in range(0, len(code_points), SLICE_SIZE)
        )
        pairs = reduce(
            _sorted_union,
            (
                self._pairs(code_points[chunk], row_indices[chunk], hash_mask)
                for chunk in slices
            ),
        )
        return pairs >> self.bits, pairs & (1 << self.bits) - 1

    def _pairs(
        self,
        code_points: np.ndarray,
        row_indices: np.ndarray,
        hash_mask: np.ndarray | None,
    ) -> np.ndarray:
        normalised = np.maximum(code_points, 0x20).astype(np.uint64)
        rolling_hash = np.zeros(len(normalised) + 1, np.uint64)
        pairs = []
        for length in range(1, self.longest + 1):
            rolling_hash = (
                rolling_hash[:-1] + normalised[length - 1 :]
            ) * _HASH_MULTIPLIER
            if length >= self.shortest:
                hashes = (rolling_hash >> 64 - self.bits).view(np.int64)
                starts = (
                    np.arange(len(hashes))
                    if hash_mask is None
                    else np.flatnonzero(hash_mask.take(hashes))
                )
                starts = starts[
                    row_indices[starts] == row_indices[starts + (length - 1)]
                ]
                pairs.append(
                    row_indices[starts].astype(np.int64) << self.bits | hashes[starts]
                )
        return _sorted_union(*pairs)


@dataclass(frozen=True)
class TextClassifier:
    """Linear model: a text's log-odds are ``intercept`` plus the ``weights`` of the sorted ``hashes`` it contains."""

    ngrams: NGrams
    hashes: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_classifier(
    examples: DataFrame,
    ngrams: NGrams = NGrams(),
    penalty: float = 10.0,
    min_z_score: float = 3.0,
) -> TextClassifier:
    """Fit a classifier on all ``text`` and ``label`` rows. ``penalty`` is the L2 strength relative to total log loss.

    The positive class, usually the minority, is weighted to balance the negative class. Rows whose label is not 0 or 1
    are dropped, null texts are treated as empty, and examples are deduplicated. If a class is missing or no n-gram is
    discriminative, the model predicts the smoothed positive rate for every text.
    """
    labelled = examples.select(
        text_or_empty().alias("text"), F.col("label").cast("double")
    ).filter("label in (0, 1)")
    deduped = materialize_to_parquet(labelled.distinct())
    n_examples, n_positive = deduped.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()

    def extract_count_keys(batches):
        for block in rebatch_by_bytes(batches, BLOCK_BYTES):
            row_indices, hashes = ngrams.present(block["text"])
            yield block["label"].to_numpy().astype(np.int64)[
                row_indices
            ] << ngrams.bits | hashes, 1

    hashes, ratios = np.empty(0, np.int64), np.empty(0)
    if 0 < n_positive < n_examples:
        counts = count_cells(deduped, extract_count_keys, 2 << ngrams.bits).reshape(
            2, -1
        )
        hashes, ratios = log_count_ratios(counts, min_z_score)
    if not len(hashes):
        return TextClassifier(
            ngrams,
            hashes,
            ratios,
            math.log((n_positive + 1) / (n_examples - n_positive + 1)),
        )
    feature_sets = _build_ngram_sets(deduped, ngrams, hashes)
    class_sizes = (n_examples - n_positive, n_positive)
    coefficients, intercept = fit_logistic_regression(
        feature_sets, ratios, counts[:, hashes], class_sizes, penalty
    )
    return TextClassifier(ngrams, hashes, coefficients * ratios, intercept)


def score_texts(docs: DataFrame, model: TextClassifier) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability of label 1 based only on that row's full text.

    Null and empty texts are scored using the intercept alone.
    """
    schema, arrow_schema = build_output_schemas(docs, ["doc_id"], "score double")

    def compute_margins(
        texts: pa.Array, hash_mask: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        row_indices, hashes = model.ngrams.present(texts, hash_mask)
        return model.intercept + np.bincount(
            row_indices, weights.take(hashes), len(texts)
        )

    def score_batches(batches):
        hash_mask = _build_hash_mask(model.hashes, model.ngrams)
        weights = np.zeros(1 << model.ngrams.bits)
        weights[model.hashes] = model.weights
        for batch in batches:
            parts = (
                compute_margins(block["text"], hash_mask, weights)
                for block in rebatch_by_bytes([batch], BLOCK_BYTES)
            )
            log_odds = np.concatenate([[], *parts])
            yield pa.record_batch(
                [batch["doc_id"], np.exp(-np.logaddexp(0, -log_odds))],
                schema=arrow_schema,
            )

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        score_batches, schema
    )


def log_count_ratios(
    counts: np.ndarray, min_z_score: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the significant hashes and their log-count ratios, given document counts per class and hash.

    Of millions of rare n-grams, many correlate with a class by chance, and this noise accumulates in long texts. A
    G-test therefore selects every hash whose ratio is at least ``min_z_score`` standard errors from zero.
    """
    candidates = np.flatnonzero(counts.sum(axis=0) > 1)
    class_shares = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    negative, positive = (counts[:, candidates] + 2 * class_shares) / class_shares
    doc_freq = counts[:, candidates].sum(axis=0)
    deviance = 2 * (
        counts[:, candidates]
        * np.log(np.maximum(counts[:, candidates], 1) / (class_shares * doc_freq))
    ).sum(axis=0)
    is_significant = deviance >= min_z_score**2
    return candidates[is_significant], np.log(
        positive[is_significant] / negative[is_significant]
    )


def _sorted_union(*parts: np.ndarray) -> np.ndarray:
    """Merge and deduplicate arrays by sorting, which is several times faster here than hash-based ``np.unique``."""
    sorted_values = np.sort(np.concatenate(parts))
    return sorted_values[np.diff(sorted_values, prepend=-1) > 0]


def _build_hash_mask(hashes: np.ndarray, ngrams: NGrams) -> np.ndarray:
    hash_mask = np.zeros(1 << ngrams.bits, bool)
    hash_mask[hashes] = True
    return hash_mask


def _build_ngram_sets(
    examples: DataFrame, ngrams: NGrams, hashes: np.ndarray
) -> DataFrame:
    """Encode each example as a set of feature indices into ``hashes``."""
    schema, arrow_schema = build_output_schemas(examples, [], SETS_SCHEMA)

    def encode_batches(batches):
        hash_mask = _build_hash_mask(hashes, ngrams)
        hash_to_index = hash_mask.cumsum(dtype=np.int32) - 1
        for block in rebatch_by_bytes(batches, PACKED_BYTES):
            row_indices, matched_hashes = ngrams.present(block["text"], hash_mask)
            packed = pack_sets(
                block["label"].to_numpy(),
                row_indices,
                hash_to_index.take(matched_hashes),
                len(hashes),
            )
            yield rows_to_batch([packed], arrow_schema)

    return examples.mapInArrow(encode_batches, schema)
