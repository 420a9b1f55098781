import random

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm.arrays import Words
from ledgerloom.llm.decontamination import (
    SHARD_BYTES,
    BenchmarkNgramIndex,
    find_contamination,
)
from tests.llm import brute_force
from tests.llm.support import (
    collect,
    make_df,
    verify_and_list_spans,
    generate_text,
    with_edge_case_rows,
)


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 1200])
def test_contamination_matches_brute_force_with_one_or_multiple_shards(
    spark, shard_bytes
):
    rng = random.Random(1)
    items = [
        (item_id, generate_text("north", size, item_id))
        for item_id, size in enumerate([1, 2, 5, 12, 13, 14, 30, 40], start=5)
    ]
    items += [
        items[4],
        (100, items[4][1]),
        (None, "no id here"),
        (101, None),
        (102, "?!"),
        (103, "École Æ"),
    ]
    excerpts = [
        " ".join(text.split()[rng.randrange(3) :])
        for _, text in items
        if text
        for _ in range(4)
    ]
    texts = [
        f"{generate_text('south', rng.randrange(300), n)} {rng.choice([str, str.upper])(excerpt)}_x"
        for n, excerpt in enumerate(excerpts)
    ]
    rows = with_edge_case_rows(
        [
            *texts,
            " - ".join(excerpts * 40),
            "no id",
            "here",
            "NO, ID: here" + " x" * 57,
            "no id here" + " x" * 58,
        ]
    )

    benchmark_df = make_df(spark, items, "item_id BIGINT, text STRING")
    for row in collect(
        find_contamination(make_df(spark, rows), benchmark_df, shard_bytes=shard_bytes),
        rows,
    ):
        assert (
            row.n_words,
            row.n_hit,
            row.item_ids,
        ) == brute_force.measure_contamination(row.text, items, 13)
        assert row.contaminated == (0 < row.n_words <= 20 * row.n_hit)
        assert (
            brute_force.measure_contamination(row.kept_text, [], 13)[0]
            == row.n_words - row.n_hit
        )
        assert (
            verify_and_list_spans(row.text, row.hit_spans) or row.kept_text == row.text
        )


def test_hash_collisions_cause_no_false_positives_or_negatives(monkeypatch):
    monkeypatch.setattr(Words, "hashes", lambda words: np.zeros(len(words), np.uint64))
    index = BenchmarkNgramIndex(
        pa.table({"item_id": ["1", "2"], "text": ["a b c", "x y"]}), 2
    )
    matches = index.scan(pa.array(["b c x", "y a", "q x y"]))
    assert matches.field("item_ids").to_pylist() == [["1"], [], ["2"]]


def test_empty_tables(spark):
    empty_benchmark_df = make_df(spark, [], "item_id BIGINT, text STRING")
    assert find_contamination(make_df(spark, []), empty_benchmark_df).collect() == []
    (row,) = find_contamination(
        make_df(spark, [(1, "some words")]), empty_benchmark_df
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (2, 0, [], False)
