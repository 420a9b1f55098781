import random

import pytest

from ledgerloom.llm import substrings
from tests.llm import brute_force
from tests.llm.support import (
    collect,
    make_df,
    verify_and_list_spans,
    generate_text,
    with_edge_case_rows,
)


def branching_texts(seed):
    """Generate texts from a three-word vocabulary so the graph has many branches and cycles."""
    rng = random.Random(seed)
    return [
        "".join(
            rng.choice("abé") + rng.choice([" ", "\n", " \t"])
            for _ in range(rng.randrange(60))
        )
        for _ in range(80)
    ]


def quoting_texts(seed):
    """Generate one long text and many that copy overlapping passages from it and from each other."""
    rng = random.Random(seed)
    texts = [generate_text("north", 30_000, seed)]
    for i in range(100):
        source_words = rng.choice([texts[0], *texts[-3:]]).split()
        start = rng.randrange(min(len(source_words), 200))
        texts.append(
            " ".join(
                [
                    generate_text("south", 20, i),
                    *source_words[start : start + rng.choice([49, 50, 51, 300])],
                ]
            )
        )
    return [*texts, texts[0], "again " * 200, "again " * 49, "again " * 70]


@pytest.mark.parametrize("width, texts_of", [(7, branching_texts), (50, quoting_texts)])
def test_passage_deduplication_matches_brute_force(spark, monkeypatch, width, texts_of):
    monkeypatch.setattr(substrings, "SPANS_PER_READ", 5)
    rows = with_edge_case_rows(texts_of(seed=1))
    expected = brute_force.deduplicate_words(rows, width)
    result_rows = collect(
        substrings.remove_repeated_passages(make_df(spark, rows), width), rows
    )
    for row in result_rows:
        assert brute_force.split_words(row.kept_text) == expected[row.doc_id, row.text]
        assert row.n_words == len(brute_force.split_words(row.text))
        removed = [
            row.text[start:end]
            for _, start, end in verify_and_list_spans(row.text, row.repeat_spans)
        ]
        assert row.n_removed == len(brute_force.split_words(" ".join(removed)))
        assert row.n_removed or row.kept_text == row.text
    assert sum(0 < row.n_removed < row.n_words for row in result_rows) > 20


def test_empty_input_returns_no_rows(spark):
    assert (
        substrings.remove_repeated_passages(make_df(spark, []))
        .select("kept_text")
        .collect()
        == []
    )
