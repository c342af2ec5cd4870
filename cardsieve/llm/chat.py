"""Split conversations into training windows that fit a token budget.

Each conversation is first split into bounded sections using prefix sums of its turns' token counts, so that very long
conversations are distributed across tasks. Within a section, prefix sums select the longest sequence of complete turns
that fits each window.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.batches import (
    rebatch_by_bytes,
    batch_to_rows,
    build_output_schemas,
    stream_batches,
    stream_rows,
)
from cardsieve.llm.chat_template import (
    CONTINUATION_MARKER,
    MARKERS,
    OTHER_MARKERS,
    ROLE_MARKERS,
    WINDOW_START,
    escape,
)
from cardsieve.llm.frames import text_or_empty
from cardsieve.llm.tokenizer import Tokenizer, broadcast_ranks
from cardsieve.operators.ordering import prefix_sums
from cardsieve.sources.workspace import materialize_to_parquet

BLOCK_BYTES = 1 << 20
# Enough tokens for a chunk's markers plus any single character.
MIN_CHUNK_TOKENS = 8


@dataclass(frozen=True)
class WindowBudget:
    """Token limits for a window and for the system turn and repeated history within it.

    Each section starts a new window. With ``learn_stop``, an assistant turn's end marker is also a training target.
    """

    tokens: int = 1024
    system_tokens: int = 384
    history_tokens: int = 256
    section_tokens: int = 65_536
    learn_stop: bool = True

    def __post_init__(self):
        fits_min_chunk = (
            min(self.system_tokens, self.tokens - self.system_tokens - 1)
            >= MIN_CHUNK_TOKENS
        )
        if not (fits_min_chunk and 0 <= self.history_tokens < self.section_tokens):
            raise ValueError(f"the parts of this budget do not fit together: {self}")


class Piece(NamedTuple):
    """A chunk of formatted text with its token ids and loss mask."""

    text: str
    ids: list[int]
    targets: list[bool]

    @classmethod
    def joining(cls, chunks: list["Piece"]) -> "Piece":
        ids, targets = (
            [item for chunk in chunks for item in chunk[field]] for field in (1, 2)
        )
        return cls("".join(chunk.text for chunk in chunks), ids, targets)

    def marked(self, is_target: bool) -> "Piece":
        return self._replace(targets=[is_target] * len(self.ids))


@dataclass(frozen=True)
class ChatFormatter:
    """Formats the turns of one section. Each marker is a single special token with an id above the vocabulary range."""

    tokenizer: Tokenizer
    budget: WindowBudget

    def turn_tokens(self, role: str, text: str) -> int:
        return len(self._opening(role).ids) + len(self._plain(text).ids) + 1

    def windows(self, turns: list[dict]) -> Iterator[tuple[Piece, int]]:
        """Yield each window and the character offset of its new turns. Earlier text is excluded from the loss."""
        prefix, chunks, cursor = [self._marker(WINDOW_START)], [], 0
        system_is_new = False
        if turns[0]["opens"] and turns[0]["role"] == "system":
            system_turn, *turns = turns
            system_chunk, *overflow = self._pieces(
                "system", system_turn["text"], self.budget.system_tokens
            )
            prefix.append(system_chunk)
            system_is_new = system_turn["is_new"]
            chunks = overflow if system_is_new else []
        capacity = self.budget.tokens - sum(len(chunk.ids) for chunk in prefix)
        for turn in turns:
            chunks += self._pieces(turn["role"], turn["text"], capacity)
            cursor = cursor if turn["is_new"] else len(chunks)

        sums = list(accumulate((len(chunk.ids) for chunk in chunks), initial=0))
        while cursor < len(chunks) or system_is_new:
            min_stop = min(cursor + 1, len(chunks))
            start = min(
                cursor,
                bisect_left(
                    sums,
                    max(
                        sums[cursor] - self.budget.history_tokens,
                        sums[min_stop] - capacity,
                    ),
                ),
            )
            stop = max(min_stop, bisect_right(sums, sums[start] + capacity) - 1)
            context = Piece.joining(prefix + chunks[start:cursor]).marked(False)
            yield Piece.joining([context, *chunks[cursor:stop]]), len(
                WINDOW_START if system_is_new else context.text
            )
            cursor, system_is_new = stop, False

    def _pieces(self, role: str, text: str, max_tokens: int) -> list[Piece]:
        header = self._opening(role)
        is_reply = role == "assistant"
        end_marker = self._marker(ROLE_MARKERS.get(role, OTHER_MARKERS)[-1]).marked(
            is_reply and self.budget.learn_stop
        )
        *leading, last = self._cut(
            text, max(max_tokens - len(header.ids) - 1, MIN_CHUNK_TOKENS // 2)
        )
        with_suffixes = [
            (chunk, self._marker(CONTINUATION_MARKER)) for chunk in leading
        ] + [(last, end_marker)]
        return [
            Piece.joining([header, chunk.marked(is_reply), suffix])
            for chunk, suffix in with_suffixes
        ]

    def _cut(self, text: str, max_tokens: int) -> list[Piece]:
        """Split text into chunks of at most ``max_tokens`` tokens, breaking before a nearby space where possible."""
        encoded = self._plain(text)
        if len(encoded.ids) <= max_tokens:
            return [encoded]
        chunks, start = [], 0
        while start < len(text):
            length = max(1, len(text) * max_tokens // len(encoded.ids))
            while True:
                stop = start + length
                if (
                    stop < len(text)
                    and (
                        space_idx := text.rfind(" ", start + length // 2 + 1, stop + 1)
                    )
                    > 0
                ):
                    stop = space_idx
                if len((chunk := self._plain(text[start:stop])).ids) <= max_tokens:
                    break
                length = max(1, length * max_tokens // len(chunk.ids))
            chunks.append(chunk)
            start = stop
        return chunks

    def _opening(self, role: str) -> Piece:
        if role in ROLE_MARKERS:
            return self._marker(ROLE_MARKERS[role][0])
        return Piece.joining(
            [
                self._marker(OTHER_MARKERS[0]),
                self._plain(role),
                self._marker(OTHER_MARKERS[1]),
            ]
        )

    def _marker(self, marker: str) -> Piece:
        return Piece(
            marker, [self.tokenizer.first_free_id + MARKERS.index(marker)], [False]
        )

    def _plain(self, text: str) -> Piece:
        return Piece(
            escaped := escape(text), self.tokenizer.encode(escaped), []
        ).marked(False)


def format_conversations(
    df: DataFrame, budget: WindowBudget = WindowBudget(), vocabulary: str | None = None
) -> DataFrame:
    """Format (``conv_id``, ``turn``, ``role``, ``text``) rows as windows numbered by ``section`` and ``window_no``.

    Each window has ``text``, ``input_ids`` and ``loss_mask``. It contains the conversation's initial system turn, some
    earlier turns as history, and the new turns starting at character offset ``new_from``. Each turn is new exactly
    once, and assistant text contributes to the loss only then. A turn too long for one window continues in the next;
    only the first chunk of an oversized system turn is repeated. A window can exceed the budget only if a role name
    is too long to fit. ``is_last`` flags the final window of each conversation.

    Null texts and roles become empty strings, and null ids form one conversation. Null turn numbers sort last, with
    ties broken by role and then text. Duplicate rows are kept as separate turns. Other columns are ignored.
    """
    ranks = broadcast_ranks(df.sparkSession, vocabulary)
    turns_df = df.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    counts_schema, counts_arrow_schema = build_output_schemas(
        turns_df, turns_df.columns, "tokens long"
    )
    schema, arrow_schema = build_output_schemas(
        turns_df,
        ["conv_id"],
        """section long, window_no int, is_last boolean, text string, input_ids array<int>, loss_mask array<boolean>,
        new_from int""",
    )

    def add_token_counts(batches):
        formatter = ChatFormatter(Tokenizer(ranks.value), budget)
        for batch in rebatch_by_bytes(batches, BLOCK_BYTES):
            token_counts = [
                formatter.turn_tokens(*turn)
                for turn in batch_to_rows(batch.select(["role", "text"]))
            ]
            yield pa.record_batch(
                [*batch.columns, token_counts], schema=counts_arrow_schema
            )

    def iter_window_rows(batches):
        formatter = ChatFormatter(Tokenizer(ranks.value), budget)
        for conv_id, section, is_last_section, section_turns in stream_rows(batches):
            windows = list(formatter.windows(section_turns))
            for window_no, (window, new_from) in enumerate(windows):
                yield conv_id, section, window_no, is_last_section and window_no == len(
                    windows
                ) - 1, *window, new_from

    # Upper bound on the token count: escaping at most doubles the text, and every token is at least one byte.
    max_tokens = F.sum(
        2 * (F.octet_length("role") + F.octet_length("text").cast("long"))
        + len(OTHER_MARKERS)
    )
    bounds_df = turns_df.groupBy(F.col("conv_id").alias("long_id")).agg(
        max_tokens.alias("most_tokens")
    )
    long_convs_df = materialize_to_parquet(
        bounds_df.filter(F.col("most_tokens") > budget.section_tokens)
    )
    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))
    sections_df = _build_single_sections(
        turns_df.join(long_convs_df, join_condition, "left_anti")
    )
    if not long_convs_df.isEmpty():
        counts_df = turns_df.join(
            long_convs_df, join_condition, "left_semi"
        ).mapInArrow(add_token_counts, counts_schema)
        sections_df = sections_df.union(_split_into_sections(counts_df, budget))
    return sections_df.mapInArrow(
        lambda batches: stream_batches(iter_window_rows(batches), arrow_schema), schema
    )


def _build_single_sections(df: DataFrame) -> DataFrame:
    """Build the same output as ``_split_into_sections`` in one shuffle, for conversations that fit in one section."""

    def build_turn_struct(turn: Column, index: Column) -> Column:
        return F.struct(
            (index == 0).alias("opens"),
            turn.role,
            turn.text,
            F.lit(True).alias("is_new"),
        )

    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", "role", "text"))
    )
    grouped_df = df.groupBy("conv_id").agg(
        F.transform(sorted_turns, build_turn_struct).alias("turns")
    )
    return grouped_df.selectExpr("conv_id", "0L as section", "true as closes", "turns")


def _split_into_sections(df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Group turns by ``conv_id`` and the ``section`` they start in, prepending earlier turns it may need as context."""
    numbered_df = df.withColumns(
        {"unnumbered": F.isnull("turn"), "row_no": F.monotonically_increasing_id()}
    )
    sort_cols = ["unnumbered", "turn", "role", "text", "row_no"]
    offsets_df = prefix_sums(
        materialize_to_parquet(numbered_df), ["conv_id"], sort_cols, {"stop": "tokens"}
    )

    first_section = F.expr(f"start div {budget.section_tokens}")
    is_first = F.col("start") == 0
    context_end = F.expr(
        f"if(start = 0 and role = 'system', total_stop, start + {budget.history_tokens})"
    )
    last_section = F.floor(
        F.least(context_end, F.col("total_stop") - 1) / budget.section_tokens
    )
    sorted_turns = F.sort_array(
        F.collect_list(
            F.struct("start", is_first.alias("opens"), "role", "text", "is_new")
        )
    )
    return (
        offsets_df.withColumn("start", F.col("stop") - F.col("tokens"))
        .withColumn("section", F.explode(F.sequence(first_section, last_section)))
        .withColumn("is_new", F.col("section") == first_section)
        .groupBy("conv_id", "section")
        .agg(
            F.expr("any(is_new and stop = total_stop) as closes"),
            F.transform(sorted_turns, lambda turn: turn.dropFields("start")).alias(
                "turns"
            ),
        )
    )
