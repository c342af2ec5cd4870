"""Rebuild and hash conversations from their windows to verify formatting dropped, duplicated and reordered nothing."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from cardsieve.llm.batches import build_output_schemas, stream_batches, stream_rows
from cardsieve.llm.chat_template import parse_turns, unescape
from cardsieve.llm.tokenizer import Tokenizer, broadcast_ranks

_DIGESTS_SCHEMA = """
    n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_windows long"""


class ParsedWindow(NamedTuple):
    """The new content of one window, or precomputed ``digests`` that replace all windows of a conversation."""

    conv_id: int | None
    section: int = 0
    window_no: int = 0
    is_last: bool = True
    new_text: str = ""
    loss_text: str = ""
    chars: int = 0
    digests: tuple | dict | None = None


def compute_conversation_digests(
    windows: DataFrame, vocabulary: str | None = None
) -> DataFrame:
    """Return one row of digests per ``conv_id``, independent of input row order.

    ``n_turns`` and ``turns_sha256`` cover the turns, serialized as role, newline, text, newline. ``loss_chars`` and
    ``loss_sha256`` cover the text selected by the loss mask. Conversations with contiguous, ordered windows are hashed
    before the shuffle. Hashing is sequential, so any other conversation is streamed through a single task, which keeps
    only a few windows in memory at a time.
    """
    ranks = broadcast_ranks(windows.sparkSession, vocabulary)
    position_columns = ParsedWindow._fields[:4]
    parsed_columns = f"new_text string, loss_text string, chars long, digests struct<{_DIGESTS_SCHEMA}>"
    parsed_schema, parsed_arrow = build_output_schemas(
        windows, position_columns, parsed_columns
    )
    schema, arrow_schema = build_output_schemas(windows, ["conv_id"], _DIGESTS_SCHEMA)

    def parse_partition(batches):
        return stream_batches(
            _digest_complete_conversations(
                _parse_windows(batches, Tokenizer(ranks.value))
            ),
            parsed_arrow,
        )

    def digest_partition(batches):
        for conv_id, group in groupby(
            map(ParsedWindow._make, stream_rows(batches)), attrgetter("conv_id")
        ):
            first = next(group)
            yield conv_id, *(
                first.digests.values()
                if first.digests
                else _compute_digests(chain([first], group))
            )

    parsed_df = windows.select(
        *position_columns, "text", "new_from", "input_ids", "loss_mask"
    ).mapInArrow(parse_partition, parsed_schema)
    sorted_df = parsed_df.repartition("conv_id").sortWithinPartitions(*position_columns)
    return sorted_df.mapInArrow(
        lambda batches: stream_batches(digest_partition(batches), arrow_schema), schema
    )


def _parse_windows(
    batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer
) -> Iterator[ParsedWindow]:
    for batch in batches:
        rows = stream_rows([batch.drop_columns(["input_ids", "loss_mask"])])
        for (*position, text, new_from), ids, mask in zip(
            rows, batch["input_ids"], batch["loss_mask"]
        ):
            targets = ids.values.filter(mask.values).to_numpy()
            loss_text = unescape(
                tokenizer.decode(targets[targets < tokenizer.first_free_id].tolist())
            )
            yield ParsedWindow(*position, text[new_from:], loss_text, len(text))


def _digest_complete_conversations(
    windows: Iterable[ParsedWindow],
) -> Iterator[ParsedWindow]:
    for (conv_id, section), group in groupby(windows, attrgetter("conv_id", "section")):
        rows = list(group)
        is_complete = (
            section == 0
            and rows[-1].is_last
            and all(row.window_no == i for i, row in enumerate(rows))
        )
        yield from (
            [ParsedWindow(conv_id, digests=_compute_digests(rows))]
            if is_complete
            else rows
        )


def _compute_digests(windows: Iterable[ParsedWindow]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    in_turn = False
    for window in windows:
        for role, text, continues in parse_turns(window.new_text):
            turns_hash.update(
                (
                    ("" if in_turn else f"{role}\n")
                    + text
                    + ("" if continues else "\n")
                ).encode()
            )
            n_turns = n_turns + (not continues)
            in_turn = continues
        loss_hash.update(window.loss_text.encode())
        loss_chars += len(window.loss_text)
        formatted_chars += window.chars
        n_windows += 1
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_windows,
    )
