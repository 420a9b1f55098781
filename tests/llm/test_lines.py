import random

import pytest

from ledgerloom.llm.lines import find_edited_copies, remove_repeated_lines
from ledgerloom.operators import scale
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect,
    make_df,
    generate_text,
    with_edge_case_rows,
)

# Unreachable thresholds disable single-line deduplication, so it cannot mask a run of lines that winnowing misses.
WINDOW_DEDUP_ONLY = {"min_chars": 10**9, "min_documents": 10**9}


@pytest.mark.parametrize(
    "width, limits",
    [(1, WINDOW_DEDUP_ONLY), (3, WINDOW_DEDUP_ONLY), (5, WINDOW_DEDUP_ONLY), (3, {})],
)
def test_line_dedup_matches_brute_force_on_frequent_lines(spark, width, limits):
    rng = random.Random(width)
    lines = ["menu", " menu\r", "home", "é", "", " ", *map(str, range(12 // width - 2))]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(120)]
    long_text = "\n".join(f"line {i % 20_000}" for i in range(50_000))
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, long_text], start=-3))
    expected = brute_force.deduplicate_lines(rows, width, **limits)
    for row in collect(
        remove_repeated_lines(make_df(spark, rows), width, **limits), rows
    ):
        assert brute_force.get_nonblank_lines(row.kept_text) == expected[row.doc_id]
        assert row.n_lines == len(brute_force.get_nonblank_lines(row.text))
        assert row.n_removed_lines == row.n_lines - len(expected[row.doc_id])
        assert row.n_removed_lines or row.kept_text == row.text


@pytest.mark.parametrize(
    "broadcast_bytes", [scale.BROADCAST_BYTES, -1], ids=["broadcast", "sieved"]
)
def test_handles_blank_lines_duplicate_rows_and_null_ids(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(scale, "BROADCAST_BYTES", broadcast_bytes)
    first_text = "a\nb\nc"
    later_text = "top\n\na\n\n b\nc\n\nend\n"
    rows = [
        (1, first_text),
        (1, first_text),
        (2, later_text),
        (2, later_text),
        (2, "a\nb"),
        (None, first_text),
        (None, "x\ny\nz"),
        (3, "x\ny\nz"),
    ]
    for row in collect(remove_repeated_lines(make_df(spark, rows)), rows):
        assert row.kept_text == (
            "top\n\n\nend\n" if row.text == later_text else row.text
        )


def test_deduplicates_single_line_footer_shared_by_ten_distinct_documents(spark):
    footer_rows = [(doc_id, f"page {doc_id}\nImprint") for doc_id in range(10)]
    below_threshold = [
        (doc_id, f"Yes.\npage {doc_id}\nYes.") for doc_id in range(10, 19)
    ]
    rows = [
        *footer_rows,
        *below_threshold,
        below_threshold[1],
        (below_threshold[2][0], "Yes."),
        (None, "Yes.\nImprint"),
    ]
    for row in collect(remove_repeated_lines(make_df(spark, rows)), rows):
        assert row.kept_text == (
            f"page {row.doc_id}" if row.doc_id in range(1, 10) else row.text
        )


def test_deduplicates_runs_of_one_or_two_long_lines(spark):
    long_line = "é" * 20
    other_line = "a second line of some length"
    short_line = "é" * 19
    expected = {
        f"{long_line}\n{other_line}": f"{long_line}\n{other_line}",
        long_line: "",
        f"top\n {long_line}\r\n\n{other_line}\nend": "top\nend",
        f"{other_line}!\nbetween\n{other_line}!": f"{other_line}!\nbetween",
        short_line: short_line,
        f"{short_line} ": f"{short_line} ",
    }
    rows = list(enumerate(expected))
    assert {
        row.text: row.kept_text
        for row in collect(remove_repeated_lines(make_df(spark, rows)), rows)
    } == expected


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_lines(make_df(spark, [])).select("kept_text").collect() == []


def test_distinguishes_edited_copies_from_partial_quotes(spark):
    original = generate_text("north", 300, 1)
    long_text = generate_text("south", 30_000, 1)
    edited_texts = [
        original.replace("\n", " EDITED\n", count) for count in (0, 2, 5, 9)
    ]
    quoting_text = f"{original[:1000]}\n{generate_text('north', 150, 2)}"
    rows = with_edge_case_rows(
        [
            original,
            *edited_texts,
            quoting_text,
            long_text,
            long_text.replace("\n", " más\n", 300),
        ]
    )
    text_by_id = dict(rows[:8])
    actual = {
        (row.doc_id, row.origin_id)
        for row in find_edited_copies(make_df(spark, rows)).collect()
    }
    duplicate_id_pairs = {(3, 2)}
    assert actual == {(-1, -2), (0, -2), (1, -2), (5, 4)} | duplicate_id_pairs
    for pair in [*actual - duplicate_id_pairs, (2, -2), (3, -2)]:
        doc_shingles, origin_shingles = (
            brute_force.shingles(text_by_id[doc_id], 5) for doc_id in pair
        )
        assert (
            5 * len(doc_shingles & origin_shingles)
            >= 4 * len(doc_shingles | origin_shingles)
        ) == (pair in actual)
    assert find_edited_copies(make_df(spark, [])).isEmpty()
