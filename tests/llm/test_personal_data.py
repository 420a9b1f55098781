"""Tests for PII detection and masking. All addresses and numbers in this file are fictitious."""

import random

from ledgerloom.llm.personal_data import CORE_RECOGNIZERS, find_personal_data
from tests.llm import brute_force
from tests.llm.support import (
    collect,
    make_df,
    verify_and_list_spans,
    with_edge_case_rows,
)
from tests.support.plans import physical_plan

FRAGMENTS = [
    "a",
    "_",
    "@",
    "b.c",
    ".",
    ".",
    "-",
    " ",
    "+1",
    "(",
    "0",
    "25",
    "1.2.",
    "256",
    "4111 1111",
    "é",
    "😀",
    "\n",
]


def test_core_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(200))) for _ in range(400)]
    rows = with_edge_case_rows(
        [
            *texts,
            "a@b.c_d@e.f",
            "0000000000001.2.3.4",
            "99999999999.1.1.1",
            "1.2.3.256.4.5.6.7",
        ]
    )
    core_kinds = {recognizer.kind for recognizer in CORE_RECOGNIZERS}
    seen_kinds = set()
    for row in collect(find_personal_data(make_df(spark, rows)), rows):
        core_spans = [
            span
            for span in verify_and_list_spans(row.text, row.personal_spans)
            if span[0] in core_kinds
        ]
        assert core_spans == brute_force.core_personal_data(row.text)
        assert row.personal_spans or row.masked_text == row.text
        seen_kinds.update(span[0] for span in core_spans)
    assert seen_kinds == core_kinds


def test_checksums_validate_matches_and_context_words_adjust_scores(spark):
    expected = {
        "4111 1111 1111 1111": [("card", 0.6)],
        "my VISA is 4111 1111 1111 1111": [("card", 0.9)],
        "4111 1111 1111 1111 is the order": [("card", 0.3)],
        "discard 4111 1111 1111 1111": [("card", 0.6)],
        "visa 4111 1111 1111 1112": [],
        "Konto GB82 WEST 1234 5698 7654 32": [("iban", 1.0)],
        "GB82WEST12345698765433": [],
        "routing 123456780": [("routing", 0.6)],
        "routing 123456781": [],
        "123456780": [],
        "TÉLÉPHONE (212) 555-0100": [("local_phone", 0.6)],
        "(212) 555-0100": [],
        "123-45-6789 but not 666-45-6789": [("ssn", 0.5)],
        "invoice 123-45-6789": [],
    }
    actual = find_personal_data(make_df(spark, enumerate(expected))).collect()
    assert {
        row.text: [(span.kind, span.score) for span in row.personal_spans]
        for row in actual
    } == expected


def test_iban_match_ends_at_country_specific_length(spark):
    """The inputs are published example IBANs, plus one with a fictitious country code."""
    expected = {
        "IBAN BE68 5390 0754 7034 BIC GKCCBEBB": "IBAN <IBAN> BIC GKCCBEBB",
        "IBAN ES91 2100 0418 4502 0005 1332 EUR": "IBAN <IBAN> EUR",
        "BE68 5390 0754 7034 NO93 8601 1117 947": "<IBAN> <IBAN>",
        "ZZ39 0000 0000 0000 01": "<IBAN>",
    }
    actual = find_personal_data(make_df(spark, enumerate(expected))).collect()
    assert {row.text: row.masked_text for row in actual} == expected


def test_handles_long_character_runs_and_many_spans(spark):
    long_runs = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "+1" + "(" * 300_000,
    ]
    expected = {
        **{run: run for run in long_runs},
        "a@b" + ".c" * 100_000: "<EMAIL>",
        "é a@b.c " * 20_000: "é <EMAIL> " * 20_000,
    }
    assert all(
        row.masked_text == expected[row.text]
        for row in find_personal_data(make_df(spark, enumerate(expected))).collect()
    )


def test_empty_input_runs_without_python_udfs_or_shuffle(spark):
    result_df = find_personal_data(make_df(spark, []))
    assert not any(
        node in physical_plan(result_df) for node in ("Python", "Arrow", "Exchange")
    )
    assert result_df.collect() == []
