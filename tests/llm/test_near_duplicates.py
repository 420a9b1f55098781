import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import count, count_distinct

from ledgerloom.functions.sql import lit
from ledgerloom.llm import near_duplicates, queries
from ledgerloom.llm.pigeonhole import ShingleSets, Similarity, generate_candidates
from tests.llm import brute_force
from tests.llm.support import collect, make_df, generate_text, with_edge_case_rows


def generate_near_duplicates(
    seed, sizes=(1, 3, 5, 8, 14, 22, 47, 70, 160), n_variants=25
):
    """Generate chains and clusters of near-duplicates on both sides of size-band limits and the similarity threshold."""
    rng, texts = random.Random(seed), []
    for size in sizes:
        variants = [generate_text("north", size, seed * 1000 + size).split()]
        for _ in range(n_variants):
            words = list(rng.choice([variants[0], variants[-1]]))
            for _ in range(rng.randrange(1 + size // 20) + 1):
                pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
                words[pos : pos + rng.randrange(2)] = [
                    f"w{rng.randrange(50)}"
                ] * rng.randrange(2)
            variants.append(words)
        texts += [rng.choice([str, str.upper])(" ".join(words)) for words in variants]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("threshold", ["0.3", "0.8", "0.85", "1"])
@pytest.mark.parametrize("width", [1, 4])
def test_candidates_include_every_similar_pair(width, threshold):
    texts = [text for text in generate_near_duplicates(seed=width) if text]
    similarity = Similarity(width, Fraction(threshold))
    all_indices = np.arange(len(texts))
    candidates = generate_candidates(
        similarity, ShingleSets.of(pa.array(texts), width), all_indices, all_indices
    )
    candidate_pairs = {
        (probe, member) for probe, members in candidates for member in members
    }
    shingle_sets = list(enumerate(brute_force.shingles(text, width) for text in texts))
    pairs = (
        (i, j, a, b)
        for i, a in shingle_sets
        for j, b in shingle_sets
        if len(b) <= len(a)
    )
    assert {
        (i, j)
        for i, j, a, b in pairs
        if len(a & b) >= similarity.threshold * len(a | b)
    } <= candidate_pairs
    assert len(candidate_pairs) < len(texts) ** 2 / 4


@pytest.mark.parametrize("width, threshold, block", [(4, 0.85, 100_000), (2, 0.8, 300)])
def test_connected_components_match_brute_force(
    spark, monkeypatch, width, threshold, block
):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    long_text = generate_text("south", 40_000, 1)
    unique_words = [f"n{i}" for i in range(23)]
    boundary_texts = [" ".join(unique_words[:size]) for size in (23, 20)]
    singletons = [generate_text("east", 30 + i, i) for i in range(20)]
    rows = with_edge_case_rows(
        [
            *generate_near_duplicates(seed=block),
            *singletons,
            *boundary_texts,
            "É",
            "é",
            " ",
            long_text,
            long_text[9000:],
        ]
    )
    expected = brute_force.find_connected_components(rows, width, threshold)
    for row in collect(
        near_duplicates.group_near_duplicates(make_df(spark, rows), width, threshold),
        rows,
    ):
        assert row.component_id == expected[row.doc_id, row.text]
        assert row.n_shingles == len(brute_force.shingles(row.text, width))


def test_link_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 500)
    rows = with_edge_case_rows(generate_near_duplicates(seed=3))
    expected = Counter(
        row for pair in brute_force.find_similar_pairs(rows, 3, 0.8) for row in pair
    )
    for row in collect(near_duplicates.count_links(make_df(spark, rows), 3, 0.8), rows):
        assert (
            row.n_links * rows.count((row.doc_id, row.text))
            == expected[row.doc_id, row.text]
        )


def test_query_returns_components_and_link_counts(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 500)
    rows = with_edge_case_rows(generate_near_duplicates(seed=4))
    make_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    components = brute_force.find_connected_components(rows, 4, 0.85)
    link_counts = Counter(
        row for pair in brute_force.find_similar_pairs(rows, 4, 0.85) for row in pair
    )
    actual = (
        queries.group_similar_documents(spark, str(tmp_path))
        .select("doc_id", "component_id", "n_links")
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        (row[0], components[row], link_counts[row] // rows.count(row)) for row in rows
    )


def test_large_cluster_deduplicates_to_one_row_with_bounded_verification(
    spark, monkeypatch
):
    input_counts = []
    original_verified = near_duplicates._verified

    def verified_spy(*args):
        input_counts.append(args[-1].select("block", "set_id").distinct().count())
        return original_verified(*args)

    monkeypatch.setattr(near_duplicates, "_verified", verified_spy)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 5000)
    text = generate_text("north", 200, 1)
    rows = [(doc_id, f"{text} page {doc_id}") for doc_id in range(600)]
    docs_df = make_df(
        spark, [*rows, rows[0], (700, None), (700, None), (701, None), (702, "other")]
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 700, 701, 702]
    assert input_counts[0] <= 4 * len(rows) and input_counts[1] == 0


def test_template_page_classes_preserve_all_links(spark):
    """Cover classes with and without internal links, including one connected only through a shorter page."""
    rows = []
    for template_seed, suffix_lengths in (
        (1, [1, 1, 1, 3, 3, 9, 9, 40]),
        (2, [0, 9, 9, 9]),
        (3, [9, 9, 9]),
    ):
        for suffix_length in suffix_lengths:
            unique_words = (f"own{len(rows)}x{pos}" for pos in range(suffix_length))
            rows += [
                (
                    len(rows),
                    " ".join(
                        [generate_text("north", 60, template_seed), *unique_words]
                    ),
                )
            ]
    rows = with_edge_case_rows([text for _, text in rows] + [rows[-1][1]])
    components = brute_force.find_connected_components(rows, 4, 0.85)
    link_counts = Counter(
        row for pair in brute_force.find_similar_pairs(rows, 4, 0.85) for row in pair
    )
    for row in collect(
        near_duplicates.group_and_count_links(make_df(spark, rows), 4, 0.85), rows
    ):
        key = row.doc_id, row.text
        assert (row.component_id, row.n_links) == (
            components[key],
            link_counts[key] // rows.count(key),
        )


def test_tile_input_size_stays_constant_as_template_page_count_grows(
    spark, monkeypatch, tmp_path
):
    input_counts = []
    original_tiles = near_duplicates._tiles
    monkeypatch.setattr(
        near_duplicates,
        "_tiles",
        lambda *args: input_counts.append(args[-1].count()) or original_tiles(*args),
    )
    linked_template = generate_text("north", 100, 1)
    unlinked_template = generate_text("south", 25, 2)
    for n_copies in (4000, 16_000):
        text_expr = f"CASE WHEN id = 0 THEN {lit(linked_template)} WHEN id <= {n_copies} THEN {lit(linked_template)} || ' page ' || id"
        text_expr += (
            f" ELSE {lit(unlinked_template)} || ' a' || id || ' b' || id END AS text"
        )
        spark.range(2 * n_copies).selectExpr("id AS doc_id", text_expr).write.parquet(
            f"{tmp_path}/{n_copies}/documents.parquet"
        )
        result_df = queries.group_similar_documents(spark, f"{tmp_path}/{n_copies}")
        counts_by_links = (
            result_df.groupBy("n_links")
            .agg(count("*"), count_distinct("component_id"))
            .collect()
        )
        assert sorted(map(tuple, counts_by_links)) == [
            (0, n_copies - 1, n_copies - 1),
            (n_copies, n_copies + 1, 1),
        ]
    assert input_counts[0] == input_counts[1] < 10


def test_empty_input_returns_empty_result(spark):
    assert (
        near_duplicates.group_near_duplicates(make_df(spark, []))
        .select("component_id")
        .collect()
        == []
    )
    assert (
        near_duplicates.group_and_count_links(make_df(spark, []))
        .select("n_links")
        .collect()
        == []
    )
