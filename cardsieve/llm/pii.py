"""Replace PII with realistic surrogates, using a one-to-one mapping across the corpus.

A surrogate is determined by the secret key, entity and attempt number, so any task can generate it. Only collisions
need a global view: they are resolved over the distinct entities, and the few that needed a retry are joined back.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.batches import (
    SPANS_TYPE,
    rows_to_batch,
    rebatch_by_bytes,
    batch_to_rows,
    build_output_schemas,
)
from cardsieve.llm.entities import find_mentions
from cardsieve.llm.frames import row_key
from cardsieve.llm.surrogates import generate_surrogate, apply_original_format
from cardsieve.sources.workspace import materialize, materialize_to_parquet

BLOCK_BYTES = 4 << 20
MAX_ATTEMPTS = 64


def replace_personal_data(docs: DataFrame, secret: bytes) -> DataFrame:
    """Return each row's ``doc_id``, pseudonymised ``text``, ``n_entities`` and surrogate ``spans`` in the new text.

    An entity gets the same surrogate across documents and formats. Surrogates are unique and never match an original
    value in the corpus. Null texts and texts without PII are unchanged, duplicate rows get identical output, and other
    columns are ignored. Raw entities are written to the checkpoint directory, so secure it like the input.
    """
    if not secret:
        raise ValueError("surrogates need a secret key")
    texts = docs.select(row_key(), "text")
    mention_schema, mention_arrow_schema = build_output_schemas(
        texts, ["key"], "start int, kind string, value string"
    )
    schema, arrow_schema = build_output_schemas(
        docs, ["doc_id"], f"text string, spans {SPANS_TYPE}"
    )

    def extract_mentions(batches):
        for block in rebatch_by_bytes(batches, BLOCK_BYTES):
            matches = (
                (key, mention)
                for key, text in batch_to_rows(block)
                for mention in find_mentions(text or "")
            )
            yield rows_to_batch(
                [
                    (key, mention.start, mention.kind, mention.value)
                    for key, mention in matches
                ],
                mention_arrow_schema,
            )

    def pseudonymise_batches(batches):
        for block in rebatch_by_bytes(batches, BLOCK_BYTES):
            rows = [
                (doc_id, *_replace_mentions(text, dict(attempts or ()), secret))
                for doc_id, text, attempts in batch_to_rows(block)
            ]
            yield rows_to_batch(rows, arrow_schema)

    mentions = materialize(texts.mapInArrow(extract_mentions, mention_schema))
    resolved = resolve_collisions(mentions.select("kind", "value").distinct(), secret)
    retries = (
        mentions.join(resolved.filter("attempt > 0"), ["kind", "value"])
        .groupBy("key")
        .agg(
            F.map_from_entries(F.collect_set(F.struct("start", "attempt"))).alias(
                "attempts"
            )
        )
    )
    joined = texts.join(materialize_to_parquet(retries), "key", "left").select(
        "key.doc_id", "text", "attempts"
    )
    return joined.mapInArrow(pseudonymise_batches, schema).selectExpr(
        "doc_id", "text", "bigint(size(spans)) as n_entities", "spans"
    )


def resolve_collisions(entities: DataFrame, secret: bytes) -> DataFrame:
    """Given distinct ``kind`` and ``value`` rows, find each one's first ``attempt`` with an unused ``surrogate``.

    Each round generates a candidate for every unresolved entity. Candidates that match an original value or an
    assigned surrogate are rejected, and ties within a round go to the entity that sorts first.
    """
    schema, arrow_schema = build_output_schemas(
        entities, [], "kind string, value string, attempt int, surrogate string"
    )

    def generate_candidates(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            yield rows_to_batch(
                [
                    (*row, generate_surrogate(secret, *row))
                    for row in batch_to_rows(batch)
                ],
                arrow_schema,
            )

    pending = materialize(entities.select("kind", "value"))
    reserved = pending.select(F.col("value").alias("surrogate"))
    resolved = None
    for attempt in range(MAX_ATTEMPTS):
        candidates = pending.withColumn("attempt", F.lit(attempt)).mapInArrow(
            generate_candidates, schema
        )
        available = candidates.join(reserved, "surrogate", "left_anti")
        deduped = available.groupBy("surrogate").agg(
            F.min(F.struct("kind", "value", "attempt")).alias("winner")
        )
        assigned = materialize(deduped.select("winner.*", "surrogate"))
        reserved = reserved.union(assigned.select("surrogate"))
        resolved = resolved.union(assigned) if resolved else assigned
        pending = materialize(pending.join(assigned, ["kind", "value"], "left_anti"))
        if not pending.count():
            return resolved
    raise RuntimeError(
        f"some entities found no free surrogate in {MAX_ATTEMPTS} attempts"
    )


def _replace_mentions(
    text: str | None, attempts: dict[int, int], secret: bytes
) -> tuple[str | None, list[tuple]]:
    parts = []
    spans = []
    read_offset = 0
    write_offset = 0
    for start, end, kind, value in find_mentions(text or ""):
        surrogate = apply_original_format(
            kind,
            generate_surrogate(secret, kind, value, attempts.get(start, 0)),
            text[start:end],
        )
        parts += [text[read_offset:start], surrogate]
        read_offset, write_offset = end, write_offset + start - read_offset + len(
            surrogate
        )
        spans.append((kind, write_offset - len(surrogate), write_offset))
    return ("".join(parts) + text[read_offset:] if parts else text), spans
