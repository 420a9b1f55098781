"""Credential scanning that evaluates all rules in a single pass over the bytes.

The rules are compiled into one automaton, which scans the texts in reverse to mark every byte
offset where a match of any rule starts. Forward matching then runs only from those few offsets. The
cost of the reverse pass does not depend on the number of rules.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.functions.sql import to_column_map
from ledgerloom.llm.arrays import Texts, to_struct_array
from ledgerloom.llm.automata import SEPARATOR, Automaton
from ledgerloom.llm.frames import annotate
from ledgerloom.llm.spans import (
    KIND_MARKER,
    SPANS_TYPE,
    replace_spans,
    spans_from_byte_ranges,
)


@dataclass(frozen=True)
class SecretRule:
    """A ``lead`` (prefix) pattern followed by a ``secret`` pattern. Secrets under ``min_length`` bytes are ignored."""

    kind: str
    secret: str
    min_length: int = 1
    lead: str = ""

    @property
    def pattern(self) -> str:
        return f"({self.lead})({self.secret})"


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
CORE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        12,
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# The published formats of widely used tokens and keys.
FORMAT_RULES = (
    SecretRule("upper_hex", r"[0-9A-F]{32,}"),
    SecretRule("github", r"(gh[pousr]|github_pat)_[A-Za-z0-9_]+", 40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    SecretRule("stripe", r"[rs]k_(live|test)_[A-Za-z0-9]+", 24),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", 39),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    SecretRule("bearer", r"[A-Za-z0-9+/_.=-]+", 24, lead=r"Bearer\x20"),
    SecretRule("url_login", r"[^\s/@]+@", 5, lead=r"://[^\s/:@]+:"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"),
)


class SecretScanner:
    """Callable that applies the compiled rules to a batch of texts and returns the matching spans."""

    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = tuple(rules)
        self._starts = Automaton.compile(
            [rule.pattern for rule in rules], anywhere=True, backward=True
        )
        self._matches = [Automaton.compile([rule.pattern]) for rule in rules]
        self._leads = [Automaton.compile([rule.lead]) for rule in rules]
        if self._starts.accepts[self._starts.start].any():
            raise ValueError("A rule must not match the empty text")

    def _follow(
        self, rule_idx: int, texts: Texts, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        data = texts.data.data
        text_ends = texts.bounds[np.searchsorted(texts.bounds, starts, "right")]
        starts, i = starts.tolist(), 0
        while i < len(starts):
            start = starts[i]
            end = self._matches[rule_idx].longest_match(data, start, text_ends[i])
            if (
                end - self._leads[rule_idx].longest_match(data, start, end)
                >= self._rules[rule_idx].min_length
            ):
                yield start, rule_idx, end
            i = bisect_left(starts, end, i + 1)

    def __call__(self, strings: pa.Array) -> pa.StructArray:
        texts = Texts.of(strings)
        states = self._starts.run(np.insert(texts.data, texts.bounds, SEPARATOR)[::-1])[
            ::-1
        ]
        accept_positions = np.flatnonzero(self._starts.accepts.any(axis=1).take(states))
        starts = accept_positions - np.searchsorted(
            texts.bounds + np.arange(len(texts.bounds)), accept_positions
        )
        rule_masks = enumerate(self._starts.accepts[states[accept_positions]].T)
        matches = sorted(
            match
            for rule_idx, mask in rule_masks
            for match in self._follow(rule_idx, texts, starts[mask])
        )
        start, rule_idx, end = np.array(matches, np.int64).reshape(-1, 3).T
        kinds = pa.array([rule.kind for rule in self._rules], pa.string())
        return to_struct_array(
            secret_spans=spans_from_byte_ranges(texts, start, end, kinds.take(rule_idx))
        )


def scan_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = CORE_RULES + FORMAT_RULES
) -> DataFrame:
    """Add ``secret_spans`` and ``masked_text``, where each span is replaced by its kind. Requires no shuffle.

    Each rule yields non-overlapping leftmost-longest matches, including the prefix. A match that is too
    short is dropped and its range is not rescanned. Matches of different rules may overlap, and spans
    with the same start follow rule order. Null or empty text has no spans and is left unchanged.
    """
    annotated = annotate(docs, SecretScanner(rules), f"secret_spans {SPANS_TYPE}")
    return annotated.withColumns(
        to_column_map(masked_text=replace_spans("secret_spans", KIND_MARKER))
    )
