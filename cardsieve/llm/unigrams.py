"""Unigram language model with additive smoothing, used as a baseline for stronger models."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.batches import rebatch_by_bytes, build_output_schemas
from cardsieve.llm.frames import row_key, text_or_empty
from cardsieve.sources.workspace import short_lived_shuffles, materialize_to_parquet

BLOCK_BYTES = 8 << 20
# Short words are broadcast if their relative frequency exceeds 1 / MAX_COMMON_WORDS, which bounds the broadcast size.
MAX_COMMON_WORDS = 1 << 21
MAX_COMMON_WORD_BYTES = 24
# Rare word scores are summed as fixed-point integers in this unit, split into high and low bits to avoid overflow.
SCORE_UNIT, HALF_BITS = 2.0**-52, 31


def compute_unigram_scores(
    docs: DataFrame,
    train_df: DataFrame,
    smoothing: float = 0.1,
    common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Return ``key``, ``n_tokens``, ``n_known``, ``train_tokens`` and the log10 ``base_score`` per row of ``docs``.

    Tokens are ASCII-lowercased words plus one end token per text; a null text has only the end token. Counts come from
    all of ``train_df``. Common words use a broadcast lookup, so only rare words need a join.
    """
    with short_lived_shuffles(docs.sparkSession):
        vocabulary = materialize_to_parquet(_count_words(train_df))
    n_words, n_distinct = vocabulary.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    n_end_tokens = train_df.count()
    total_tokens = n_words + n_end_tokens
    denominator = total_tokens + smoothing * (n_distinct + (n_end_tokens > 0) + 1)
    is_common = (F.col("count") > total_tokens / common_words) & (
        F.octet_length("word") <= MAX_COMMON_WORD_BYTES
    )
    common_bc = docs.sparkSession.sparkContext.broadcast(
        vocabulary.filter(is_common).toArrow()
    )

    texts = docs.select(row_key(), text_or_empty().alias("text"))
    schema, arrow_schema = build_output_schemas(
        texts, ["key"], "n_tokens long, n_common long, score double, rare array<string>"
    )

    def score_common_words(batches):
        # Leading and trailing whitespace produces empty tokens. Like rare words (index -1), they score zero here.
        lookup_words = pa.concat_arrays(
            [
                *common_bc.value["word"].chunks,
                pa.array([""], common_bc.value["word"].type),
            ]
        )
        scores = np.append(
            np.log10((common_bc.value["count"].to_numpy() + smoothing) / denominator),
            [0, 0],
        )
        end_score = np.log10((n_end_tokens + smoothing) / denominator)
        for block in rebatch_by_bytes(batches, BLOCK_BYTES):
            tokens = _pieces(block["text"])
            word_ids = (
                pc.index_in(tokens.flatten(), lookup_words).fill_null(-1).to_numpy()
            )
            offsets = tokens.offsets.to_numpy()
            rare_indices = np.flatnonzero(word_ids < 0)
            rare_offsets = np.searchsorted(rare_indices, offsets)
            word_counts = np.diff(
                offsets
                - np.searchsorted(
                    np.flatnonzero(word_ids == len(lookup_words) - 1), offsets
                )
            )
            n_rare = np.diff(rare_offsets)
            row_indices = np.arange(len(block)).repeat(np.diff(offsets))
            score = (
                np.bincount(row_indices, scores.take(word_ids), len(block)) + end_score
            )
            rare_words = pa.ListArray.from_arrays(
                rare_offsets, tokens.flatten().take(rare_indices)
            )
            columns = [
                block["key"],
                word_counts + 1,
                word_counts - n_rare + (n_end_tokens > 0),
                score,
                rare_words,
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    partial_scores = materialize_to_parquet(
        texts.mapInArrow(score_common_words, schema).withColumn(
            "row_no", F.monotonically_increasing_id()
        )
    )
    word_score = F.log10((F.coalesce("count", F.lit(0)) + smoothing) / denominator)
    # Integer sums are order-independent, so identical texts get identical scores.
    fixed_point = (word_score / SCORE_UNIT).cast("long")
    high_sum = F.sum(F.shiftright(fixed_point, HALF_BITS))
    low_sum = F.sum(fixed_point.bitwiseAND((1 << HALF_BITS) - 1))
    rare_score = (high_sum * 2.0**HALF_BITS + low_sum) * SCORE_UNIT
    rare_totals = (
        partial_scores.select("row_no", F.explode("rare").alias("word"))
        .join(vocabulary, "word", "left")
        .groupBy("row_no")
        .agg(F.count("count").alias("n_rare_known"), rare_score.alias("rare_score"))
    )
    return partial_scores.join(rare_totals, "row_no", "left").select(
        "key",
        "n_tokens",
        F.expr("n_common + coalesce(n_rare_known, 0) as n_known"),
        F.lit(total_tokens).cast("long").alias("train_tokens"),
        F.expr("score + coalesce(rare_score, 0) as base_score"),
    )


def _pieces(texts: pa.Array) -> pa.ListArray:
    """ASCII-lowercase each text and split it on whitespace. The result may include empty tokens."""
    return pc.ascii_split_whitespace(pc.ascii_lower(texts))


def _count_words(train_df: DataFrame) -> DataFrame:
    def count_batch_words(batches):
        for block in rebatch_by_bytes(batches, BLOCK_BYTES):
            yield pa.record_batch(
                _pieces(block["text"]).flatten().value_counts().flatten(),
                ["word", "count"],
            )

    partial_counts = train_df.select(text_or_empty().alias("text")).mapInArrow(
        count_batch_words, "word string, count long"
    )
    return (
        partial_counts.filter(F.octet_length("word") > 0)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
