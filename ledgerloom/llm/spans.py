"""Helpers for spans, which operators use to annotate ranges of a text.

A span has a ``kind`` and a half-open range, given as ``start`` to ``end`` in code points and as
``start_byte`` to ``end_byte`` in UTF-8 bytes. A text's spans are sorted by start and may overlap.
"""

import numpy as np
import pyarrow as pa

from ledgerloom.functions.sql import let
from ledgerloom.llm.arrays import (
    Texts,
    Words,
    to_list_array,
    find_runs,
    to_struct_array,
)
from ledgerloom.llm.frames import TEXT, prefix_scan

SPANS_TYPE = "ARRAY<STRUCT<kind STRING, start BIGINT, end BIGINT, start_byte BIGINT, end_byte BIGINT>>"

# Placeholder for a masked span, such as <EMAIL>.
KIND_MARKER = "concat('<', upper(span.kind), '>')"


def spans_from_byte_ranges(
    texts: Texts, starts: np.ndarray, stops: np.ndarray, kinds: pa.Array
) -> pa.ListArray:
    """Convert batch-level byte ranges to per-text spans. Ranges must be non-empty and sorted by start."""
    text_idx = np.searchsorted(texts.bounds, starts, "right") - 1
    byte_offsets = texts.bounds[text_idx]
    char_offsets, start, end = texts.characters_before(
        np.stack([byte_offsets, starts, stops])
    )
    spans = to_struct_array(
        kind=kinds,
        start=start - char_offsets,
        end=end - char_offsets,
        start_byte=starts - byte_offsets,
        end_byte=stops - byte_offsets,
    )
    return to_list_array(np.bincount(text_idx, minlength=len(texts.bounds) - 1), spans)


def spans_from_words(words: Words, flagged: np.ndarray, kind: str) -> pa.ListArray:
    """Return one span for each run of consecutive flagged words."""
    word_idx = np.flatnonzero(flagged)
    run_starts, run_lengths = find_runs(
        word_idx - np.arange(len(word_idx)), words.text_of(word_idx)
    )
    first_word = word_idx[run_starts]
    return spans_from_byte_ranges(
        words.texts,
        words.starts[first_word],
        words.stops[first_word + run_lengths - 1],
        pa.repeat(kind, len(first_word)),
    )


def replace_spans(spans_col: str, replacement: str = "''") -> str:
    """Build SQL that replaces each span in the text with ``replacement``, an expression that may reference ``span``.

    Overlapping spans are merged and use the first span's replacement. The text is sliced by byte offset,
    because locating a code point would require a scan from the start of the text for every span.
    """
    gap = "CAST(substring(bytes, done + 1, span.start_byte - done) AS STRING)"
    segment = let(
        f"IF(span.start_byte < done, '', concat({gap}, {replacement}))",
        done="coalesce(get(reach, i - 1), 0)",
    )
    tail = "CAST(substring(bytes, element_at(reach, -1) + 1) AS STRING)"
    replaced_text = let(
        f"concat(array_join(transform({spans_col}, (span, i) -> {segment}), ''), {tail})",
        bytes=f"CAST({TEXT} AS BINARY)",
        reach=prefix_scan(f"{spans_col}.end_byte", "greatest({0}, {1})"),
    )
    return f"IF(size({spans_col}) > 0, {replaced_text}, CAST(text AS STRING))"
