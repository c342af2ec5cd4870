"""Tests for PII detection and surrogate guarantees. All names, numbers and keys here are synthetic."""

import re

import pytest
import regex

from cardsieve.llm.entities import GIVEN_NAMES, find_mentions, luhn_remainder
from cardsieve.llm.jobs import pseudonymised_documents
from cardsieve.llm.pii import replace_personal_data
from cardsieve.llm.surrogates import generate_surrogate, apply_original_format
from tests.llm.corpus import (
    document,
    read_input_rows,
    make_edge_case_documents,
    collect_records,
    table,
    to_sorted_tuples,
)

KEY = b"a key for the tests"
WELL_FORMED_PII = [
    ("email", "Jo.Doe+7@mail.example.org"),
    ("email", "иван@пример.рф"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "202.555.0143"),
    ("phone", "+44 20 7946 0958"),
    ("card", "4111 1111 1111 1111"),
    ("card", "378282246310005"),
    ("ssn", "078-05-1120"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("ipv4", "192.0.2.17"),
]


def shape(text: str) -> str:
    for pattern, placeholder in (
        (r"\p{Cyrillic}", "ж"),
        ("[a-z]", "a"),
        ("[A-Z]", "A"),
        ("[0-9]", "0"),
    ):
        text = regex.sub(pattern, placeholder, text)
    return text


def surrogates(text: str, key: bytes = KEY) -> list[str]:
    return [
        apply_original_format(
            kind, generate_surrogate(key, kind, value, 0), text[start:end]
        )
        for start, end, kind, value in find_mentions(text)
    ]


def extract_span_texts(row: dict) -> list[str]:
    return [row["text"][span["start"] : span["end"]] for span in row["spans"]]


@pytest.mark.parametrize(("kind", "spelling"), WELL_FORMED_PII)
def test_surrogate_preserves_kind_and_format_and_depends_on_key(kind, spelling):
    (surrogate,) = surrogates(f"see ({spelling}).")
    assert shape(surrogate) == shape(spelling)
    assert [mention.kind for mention in find_mentions(surrogate)] == [kind]
    assert len({spelling, surrogate, *surrogates(spelling, b"another key")}) == 3
    assert kind != "card" or luhn_remainder(surrogate.replace(" ", "")) == 0


def test_ignores_non_pii_numbers_and_capitalised_words():
    text = "Apache License 2.0, v1.2.3.4.5 of 2024-01-15 at 12:30:45. 999.1.1.1, 3.1415926535897932, 1700000000000, a@b"
    assert find_mentions(text) == []


def test_name_surrogates_preserve_gender_and_script():
    latin_given, latin_family, cyrillic_given, cyrillic_family, greek_given, _ = (
        surrogates("Mary O'Neil, Ольга Петрова, Νικόλαος Παππάς")
    )
    assert {latin_given, cyrillic_given} <= set(
        GIVEN_NAMES["female"]
    ) and greek_given in GIVEN_NAMES["male"]
    names = (
        f"{latin_given}{latin_family} {cyrillic_given}{cyrillic_family} {greek_given}"
    )
    assert regex.fullmatch(r"\p{Latin}+ \p{Cyrillic}+ова \p{Greek}+", names)


def test_surrogates_are_consistent_across_documents_and_formats(spark):
    first_text = "John Quibble (jq@example.org, +1 (202) 555-0143) wrote from 2001:db8::8a2e. Later QUIBBLE left."
    second_text = (
        "Mr. Quibble: JQ@EXAMPLE.ORG or 202-555-0143, 2001:0db8:0:0:0:0:0:8a2e"
    )
    docs_df = table(
        spark,
        [
            document(1, first_text),
            *[document(2, second_text)] * 2,
            *make_edge_case_documents(),
        ],
    )
    actual = collect_records(replace_personal_data(docs_df, KEY))
    surrogates_by_doc = {row["doc_id"]: extract_span_texts(row) for row in actual}
    _, family_name, email, phone, ip_address, upper_family_name = surrogates_by_doc[1]
    assert surrogates_by_doc[2] == [
        family_name,
        email.upper(),
        f"{phone[4:7]}-{phone[9:]}",
        ip_address,
    ]
    assert upper_family_name == family_name.upper() != "QUIBBLE"
    assert len(actual) == len(make_edge_case_documents()) + 3
    rows_without_pii = [row for row in actual if not row["n_entities"]]
    assert to_sorted_tuples(rows_without_pii, "doc_id", "text") == to_sorted_tuples(
        make_edge_case_documents(), "doc_id", "text"
    )


def test_surrogates_do_not_collide_in_small_value_space(spark):
    originals = [".".join(str(number)) for number in range(1_111, 1_711)] + [
        "Anna Quibble",
        "Mary Quibble",
    ]
    docs_df = table(spark, [document(i, text) for i, text in enumerate(originals * 2)])
    texts = dict(
        to_sorted_tuples(replace_personal_data(docs_df, KEY), "doc_id", "text")
    )
    assert all(texts[i] == texts[i + len(originals)] for i in range(len(originals)))
    assert len(set(texts.values()) - set(originals)) == len(originals)


def test_replaces_pii_in_sample_documents_and_leaves_others_unchanged(spark, medium):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\b\d{16}\b|\b(?:\d+\.){3}\d+|\+1 \(\d{3}\) 555-\d{4}",
        re.IGNORECASE,
    )
    texts = dict(
        to_sorted_tuples(pseudonymised_documents(spark, medium), "doc_id", "text")
    )
    for row in read_input_rows(medium):
        pii_values = pii_pattern.findall(row["text"])
        assert not any(value in texts[row["doc_id"]] for value in pii_values)
        assert bool(pii_values) == (texts[row["doc_id"]] != row["text"])
