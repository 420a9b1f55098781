"""Brute-force reference implementations of the operators in plain Python. Rows are (doc_id, text)."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def deduplicate_words(rows, width):
    """Map each row to its words, excluding those in an n-gram that also occurs in a document with a smaller id."""
    first_doc_id = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in windows(split_words(text), width):
            first_doc_id.setdefault(ngram, doc_id)
    deduplicated = {}
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            s
            for s, ngram in enumerate(windows(words, width))
            if doc_id is not None and first_doc_id[ngram] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        deduplicated[doc_id, text] = [
            word for index, word in enumerate(words) if index not in removed
        ]
    return deduplicated


def get_nonblank_lines(text):
    return [
        content
        for line in (text or "").split("\n")
        if (content := line.strip(" \t\r\v\f"))
    ]


def deduplicate_lines(rows, width, min_chars=20, min_documents=10):
    """Map each id (must be unique) to its lines, dropping duplicate windows and long or frequent duplicate lines."""
    seen, deduplicated = set(), {}
    doc_frequency = Counter(
        line for _, text in rows for line in set(get_nonblank_lines(text))
    )
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        lines, removed = get_nonblank_lines(text), set()
        for start, window in enumerate(windows(lines, width)):
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        for index, line in enumerate(lines):
            if line in seen and (
                len(line) >= min_chars or doc_frequency[line] >= min_documents
            ):
                removed.add(index)
            seen.add(line)
        deduplicated[doc_id] = [
            line for index, line in enumerate(lines) if index not in removed
        ]
    return deduplicated


def shingles(text, width):
    words = split_words(ascii_lower(text))
    return frozenset(windows(words, min(width, len(words))) if words else ())


def find_similar_pairs(rows, width, threshold):
    """Compare all pairs of rows and yield those whose Jaccard similarity is at least ``threshold``."""
    shingle_sets = [
        (row, shingles(row[1], width)) for row in rows if row[0] is not None
    ]
    for (left_row, left), (right_row, right) in combinations(shingle_sets, 2):
        overlap = len(left & right)
        if overlap and Fraction(overlap, len(left) + len(right) - overlap) >= Fraction(
            str(threshold)
        ):
            yield left_row, right_row


def find_connected_components(rows, width, threshold):
    """Map each row to the minimum id in its connected component."""
    components = {row: {row} for row in rows if row[0] is not None}
    for a, b in find_similar_pairs(rows, width, threshold):
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {
        row: min(doc_id for doc_id, _ in components[row]) if row in components else None
        for row in rows
    }


def measure_contamination(text, benchmark_items, width):
    """Return the word count, the number of contaminated words, and the ids of the matching benchmark items."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, item_words in (
        (item_id, tokenize(item)) for item_id, item in benchmark_items
    ):
        for ngram in (
            windows(item_words, min(width, len(item_words))) if item_words else ()
        ):
            item_ids_by_ngram[ngram].add(item_id)
    words, matched_positions, matched_ids = tokenize(text), set(), set()
    for size in {len(ngram) for ngram in item_ids_by_ngram}:
        for start, ngram in enumerate(windows(words, size)):
            if ngram in item_ids_by_ngram:
                matched_positions.update(range(start, start + size))
                matched_ids |= item_ids_by_ngram[ngram]
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def compute_text_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(windows(words, 3))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(windows(words, 3))
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def _find_spans(text, rules):
    matches = (
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, is_valid) in enumerate(rules)
        for match in filter(is_valid, re.finditer(pattern, text or "", re.ASCII))
    )
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def core_secrets(text):
    assignment_pattern = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, lambda match: len(match[2]) >= 12),
        ("access", r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
        ("hex", r"[0-9a-f]+", lambda match: len(match[0]) >= 16),
    ]
    return _find_spans(text, rules)


def core_personal_data(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match[0])]

    def passes_luhn(digits):
        return (
            sum(
                sum(divmod(digit * (1 + index % 2), 10))
                for index, digit in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match[0].split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    ]
    return _find_spans(text, rules)
