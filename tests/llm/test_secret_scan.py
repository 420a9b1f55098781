"""Tests for secret scanning. All credentials in this file are fake."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.automata import Automaton
from ledgerloom.llm.secret_scan import CORE_RULES, scan_secrets
from tests.llm import brute_force
from tests.llm.support import (
    collect,
    make_df,
    verify_and_list_spans,
    with_edge_case_rows,
)

PATTERNS = st.recursive(
    st.sampled_from(["a", "b", "[ab]", "[^a]", "(?i:C)", "."]),
    lambda subpatterns: st.tuples(
        st.sampled_from(["{}{}", "({}|{})", "({})*{}", "({})+{}", "({}){{2,3}}({})?"]),
        subpatterns,
        subpatterns,
    ).map(lambda sample: sample[0].format(*sample[1:])),
    max_leaves=4,
)
FRAGMENTS = [
    "token",
    "PassWd",
    "api_key",
    "apikey",
    "=",
    "=",
    ":",
    " ",
    '"',
    "AKIA",
    "Q7Z2K9X",
    "0123abcd",
    "é",
    "😀",
    "\n",
]


@settings(deadline=None)
@given(
    st.lists(PATTERNS, min_size=1, max_size=3), st.text("abc", min_size=1, max_size=10)
)
def test_combined_automaton_finds_match_starts_for_each_pattern(patterns, text):
    automaton = Automaton.compile(patterns, anywhere=True, backward=True)
    states = automaton.run(np.frombuffer(text[::-1].encode(), np.uint8))[::-1]
    expected = [
        [bool(re.match(pattern, text[start:])) for pattern in patterns]
        for start in range(len(text))
    ]
    assert automaton.accepts[states].tolist() == expected


def test_equivalent_states_are_merged():
    # The textbook minimal DFA has four states; ours has a fifth for bytes other than a and b.
    assert len(Automaton.compile(["(a|b)*abb"]).transitions) == 5
    assert len(Automaton.compile(["(a|b)*abb|b*a[ab]*abb"]).transitions) == 5


@pytest.mark.parametrize("pattern", ["^a", "a$", r"\ba", "(?=a)b", "a+?"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError, match="not supported"):
        Automaton.compile([pattern])


def test_core_spans_match_regex_reference(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(300))) for _ in range(300)]
    cross_lane_texts = [
        "token" + " " * 3000 + "=" + "x" * 3000,
        "f" * 100_000,
        "é 0123456789abcdef" * 20_000,
    ]
    rows = with_edge_case_rows(
        [
            *texts,
            *cross_lane_texts,
            "token=token= abcdefghijklmnop",
            "01234567",
            "89abcdef",
        ]
    )
    core_kinds = {rule.kind for rule in CORE_RULES}
    seen_kinds = set()
    for row in collect(scan_secrets(make_df(spark, rows)), rows):
        core_spans = [
            span
            for span in verify_and_list_spans(row.text, row.secret_spans)
            if span[0] in core_kinds
        ]
        assert core_spans == brute_force.core_secrets(row.text)
        assert row.secret_spans or row.masked_text == row.text
        seen_kinds.update(span[0] for span in core_spans)
    assert seen_kinds == core_kinds


def test_masks_additional_formats_and_merges_overlapping_spans(spark):
    expected = {
        "é token = '" + "0a" * 10 + "' é": "é <ASSIGN>' é",
        "use ghp_" + "Zq" * 18 + ", not ghp_short": "use <GITHUB>, not ghp_short",
        "at https://ann:made-up@example.com/": "at https<URL_LOGIN>example.com/",
        "-----BEGIN RSA PRIVATE KEY-----\nTWFkZSB1cA==\n-----END": "<PRIVATE_KEY>-----END",
    }
    assert {
        row.text: row.masked_text
        for row in scan_secrets(make_df(spark, enumerate(expected))).collect()
    } == expected


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(make_df(spark, [])).select("masked_text").collect() == []
