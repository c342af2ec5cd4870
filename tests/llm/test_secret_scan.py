"""Tests for secret detection: rules against a regex reference, and models on unseen tokens. All keys here are fake."""

import base64
import hashlib
import random
import re

import numpy as np
import pytest

from cardsieve.llm.jobs import secret_findings
from cardsieve.sources.tables import read_table
from tests.llm.corpus import (
    document,
    read_input_rows,
    make_edge_case_documents,
    generate_text,
    collect_records,
    to_sorted_tuples,
    write_corpus,
)

UNKNOWN_FORMAT_SECRET = "q8Zr1VxT0bN5kWm3Yd7LpJ2c"
TEXTS = [
    f"😀 é Token = '{'0f' * 12}' {'a' * 23} API_KEY\":abcdef passwd=short pass=nothing",
    f"{'AKIA' + 'X' * 16} {'AKIA' + 'X' * 15} secret:{'AKIA' * 6} ſecret=abcdefg token=token :abcdefg",
    f"{generate_text(1, 30_000)} {UNKNOWN_FORMAT_SECRET}",
]


def plain_findings(row: dict) -> tuple:
    text = row["text"] or ""
    assignment_pattern = (
        r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    )
    assignment_matches = re.finditer(assignment_pattern, text, re.ASCII | re.IGNORECASE)
    spans = {
        "assign": [match.span() for match in assignment_matches if len(match[2]) >= 6],
        "access": [
            match.span()
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 20
        ],
        "hex": [
            match.span()
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 24
        ],
    }
    sorted_spans = sorted(
        ((kind, *span) for kind in spans for span in spans[kind]),
        key=lambda span: span[1],
    )
    serialized_spans = ",".join(":".join(map(str, span)) for span in sorted_spans)
    return (
        row["doc_id"],
        *map(len, spans.values()),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def test_rules_match_reference_and_models_add_only_unknown_format_secret(
    spark, small, tmp_path
):
    rows = [
        *read_input_rows(small),
        *make_edge_case_documents(),
        *(document(9_000 + i, text) for i, text in enumerate(TEXTS)),
    ]
    actual = collect_records(secret_findings(spark, write_corpus(tmp_path, rows)))
    expected = sorted(map(plain_findings, rows), key=repr)
    assert (
        to_sorted_tuples(
            actual, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256"
        )
        == expected
    )
    end = len(TEXTS[-1])
    assert [
        row["spans"] for row in actual if row["n_random"] and not row["n_assign"]
    ] == [f"random:{end - 24}:{end}"]
