"""Tests that chat windows are lossless and stay within the token budget. All turns defined here are synthetic."""

import hashlib
import re
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsieve.llm.chat import WindowBudget, format_conversations
from cardsieve.llm.chat_digests import compute_conversation_digests
from cardsieve.llm.chat_template import MARKERS, escape, parse_turns
from cardsieve.llm.jobs import chat_windows
from cardsieve.sources.workspace import materialize_to_parquet
from tests.llm.corpus import read_input_rows, generate_text, to_sorted_tuples

BUDGET = WindowBudget(
    tokens=96, system_tokens=24, history_tokens=30, section_tokens=400
)
SCHEMA = pa.schema(
    {
        "conv_id": "int64",
        "turn": "int64",
        "role": "string",
        "text": "string",
        "tokens": "string",
    }
)
TURNS = [
    dict(zip(SCHEMA.names, turn))
    for turn in [
        (1, -1, "system", "Be brief."),
        *(
            (1, i, ("user", "assistant")[i % 2], f"{i} {generate_text(i, 1 + i % 5)}")
            for i in range(150)
        ),
        (2, 0, "system", generate_text(1, 90)),
        (2, 1, "user", "😀" * 200),
        (2, 2, "assistant", generate_text(2, 3_000) + "\\" * 300),
        (2, 3, "system", "A later instruction."),
        *(
            (3, 0, role, "".join(MARKERS) + "\\")
            for role in ("user", "assistant", "[TURN]")
        ),
        *[(4, 1, "assistant", "twice")] * 2,
        (4, None, "assistant", "last"),
        (4, 1, None, None),
        (4, 0, "assistant", ""),
        (5, 0, "system", "Alone."),
        (None, None, None, None),
    ]
]


def compute_reference_digests(turns: list[dict]) -> list[tuple]:
    digests = []
    for conv_id, conv_turns in groupby(
        sorted(turns, key=lambda row: repr(row["conv_id"])), lambda row: row["conv_id"]
    ):
        sorted_turns = sorted(
            (row["turn"] is None, row["turn"], row["role"] or "", row["text"] or "")
            for row in conv_turns
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted_turns)
        replies = "".join(
            text for *_, role, text in sorted_turns if role == "assistant"
        )
        transcript_sha, replies_sha = (
            hashlib.sha256(text.encode()).hexdigest() for text in (transcript, replies)
        )
        digests.append(
            (conv_id, len(sorted_turns), transcript_sha, len(replies), replies_sha)
        )
    return sorted(digests, key=repr)


@pytest.fixture(scope="module")
def windows(spark):
    return materialize_to_parquet(
        format_conversations(
            spark.createDataFrame(pa.Table.from_pylist(TURNS[::-1], SCHEMA)), BUDGET
        )
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*MARKERS, "\\", "<", "[", "/s>", "SYS>>", "\n", "a"])
    ).map("".join)
)
def test_escaped_text_is_never_parsed_as_a_marker(text):
    formatted = f"<s><<SYS>>{escape(text)}<</SYS>>[REPLY]{escape(text)}</s>"
    assert list(parse_turns(formatted)) == [
        ("system", text, False),
        ("assistant", text, False),
    ]


@pytest.mark.parametrize("scattered", [False, True])
def test_edge_case_conversations_round_trip(windows, scattered):
    digests_df = compute_conversation_digests(
        windows.repartition(3) if scattered else windows
    )
    assert to_sorted_tuples(
        digests_df.drop("formatted_chars", "n_windows")
    ) == compute_reference_digests(TURNS)
    assert to_sorted_tuples(windows.filter("is_last"), "conv_id") == [
        digest[:1] for digest in compute_reference_digests(TURNS)
    ]


def test_sample_conversations_round_trip(spark, small):
    digests_df = compute_conversation_digests(chat_windows(spark, small)).drop(
        "formatted_chars", "n_windows"
    )
    assert to_sorted_tuples(digests_df) == compute_reference_digests(
        read_input_rows(small, "conversations")
    )
