"""Tests for SimHash fingerprints, anchors and near-duplicate groups against a brute-force pairwise reference."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest
from cardsieve.llm.jobs import near_duplicate_groups
from tests.llm.corpus import (
    document,
    read_input_rows,
    make_edge_case_documents,
    generate_text,
    table,
    to_sorted_tuples,
    split_words,
    write_corpus,
)


def compute_reference_simhash(text: str | None) -> int:
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return set(components.values())


def find_pairs_within_distance(
    fingerprints, max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_near_duplicate_groups_match_brute_force_reference(spark, small, tmp_path):
    near_duplicates = [
        document(5_000 + i, f"{generate_text(7, 900)} {generate_text(i, 3 * i)}")
        for i in range(12)
    ]
    rows = read_input_rows(small) + make_edge_case_documents() + near_duplicates
    doc_fingerprints = [
        (row["doc_id"], compute_reference_simhash(row["text"])) for row in rows
    ]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    expected = []
    for component in find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 4)
    ):
        members = [
            (doc_id, fingerprint)
            for doc_id, fingerprint in doc_fingerprints
            if fingerprint in component
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [
            (doc_id, f"{fingerprint:016x}", min_doc_id)
            for doc_id, fingerprint in members
        ]
    assert find_pairs_within_distance(fingerprints, 4)
    assert to_sorted_tuples(
        near_duplicate_groups(spark, write_corpus(tmp_path, rows))
    ) == sorted(expected, key=repr)
