import random
import re
from collections import Counter
from itertools import combinations, permutations
from math import factorial

import duckdb
import pytest

from ledgerloom.llm import filter_audit, queries, queries_sql
from ledgerloom.llm.filter_audit import FilterLattice
from ledgerloom.operators import scale
from tests.llm.support import make_df, generate_text, with_edge_case_rows
from tests.support.plans import assert_scalable
from tests.support.tables import assert_same_rows

UNIQUE_WORDS_TEXT = " ".join(f"word{i}" for i in range(60))
TEXTS = [
    UNIQUE_WORDS_TEXT,
    generate_text("north", 30_000, 1),
    UNIQUE_WORDS_TEXT,
    UNIQUE_WORDS_TEXT.upper(),
    f"{UNIQUE_WORDS_TEXT} 5 $",
    "SHORT & LOUD",
    "again " * 60,
]


def failures(rows):
    """Yield the set of failed filter names for each row."""
    for doc_id, text, *_ in rows:
        text, words = text or "", re.findall(r"[^\x20\x09-\x0D]+", text or "")
        earlier_texts = [
            other[1] or ""
            for other in rows
            if None not in (doc_id, other[0]) and other[0] < doc_id
        ]
        failure_flags = (
            len(words) < 50,
            100 * len(set(words)) < 65 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            any(symbol in text for symbol in "#$%&*|"),
            text in earlier_texts,
        )
        yield {name for name, failed in zip("ABCDE", failure_flags) if failed}


def simulate_filter_orders(docs, orders):
    """Apply each filter order to (part, failed filters, *label flags) tuples and yield per-step audit counts."""
    for part in {doc[0] for doc in docs}:
        part_docs, steps, shapley = (
            [doc[1:] for doc in docs if doc[0] == part],
            [],
            Counter(),
        )
        for order in orders:
            remaining = part_docs
            for step, name in enumerate(order, 1):
                removed, remaining = [doc for doc in remaining if name in doc[0]], [
                    doc for doc in remaining if name not in doc[0]
                ]
                failure_sets = [failed for failed, *_ in part_docs if name in failed]
                removed_per_label = (
                    sum(doc[label_idx] for doc in removed)
                    for label_idx in range(1, len(part_docs[0]))
                )
                counts = (
                    len(remaining),
                    len(removed),
                    len(failure_sets) - len(removed),
                    failure_sets.count({name}),
                    *removed_per_label,
                )
                steps.append((name, (part, "".join(order), step, *counts)))
                shapley[name] += len(removed)
        yield from ((*row, shapley[name]) for name, row in steps)


def test_unconstrained_path_counts_are_factorials():
    lattice = FilterLattice("ABCDE")
    assert lattice.reaching == [factorial(state.bit_count()) for state in range(32)]
    assert lattice.leaving == [factorial(5 - state.bit_count()) for state in range(32)]
    assert len(lattice.edges) == 80 and lattice.edges == Counter(
        edge for path in lattice.paths() for edge in path
    )


@pytest.mark.parametrize(
    ("names", "before"), [("", []), ("AA", []), ("AB", [("A", "B"), ("B", "A")])]
)
def test_lattice_rejects_empty_duplicate_or_cyclic_filters(names, before):
    with pytest.raises(ValueError, match="filters"):
        FilterLattice(names, before)


def test_constrained_audit_weights_only_edges_of_valid_orders(spark):
    rng = random.Random(3)
    before = [("w", "y"), ("x", "y")]
    rows = [
        (rng.choice(["p", "q", None]), *rng.choices([True, False, None], k=4))
        for _ in range(200)
    ]
    docs_df = make_df(
        spark, rows, "part STRING, w BOOLEAN, x BOOLEAN, y BOOLEAN, z BOOLEAN"
    )
    edges_df = filter_audit.audit_edges(
        docs_df, {name: name for name in "wxyz"}, "part", before=before
    )
    orders = [
        order
        for order in permutations("wxyz")
        if all(order.index(a) < order.index(b) for a, b in before)
    ]
    expected = list(
        simulate_filter_orders(
            [(part, {n for n, f in zip("wxyz", fails) if f}) for part, *fails in rows],
            orders,
        )
    )
    assert_same_rows(
        filter_audit.expand_steps_by_order(
            edges_df, FilterLattice("wxyz", before)
        ).drop("filter"),
        expected,
    )

    shapley_rows = filter_audit.shapley_values(edges_df).collect()
    assert sum(row.shapley_value for row in shapley_rows) == pytest.approx(
        sum(any(row[1:]) for row in rows)
    )
    assert all(
        row.least_removed <= row.shapley_value <= row.most_removed
        for row in shapley_rows
    )


@pytest.mark.parametrize("case", ["odd rows", "too large to broadcast", "no rows"])
def test_audit_query_matches_brute_force(spark, tmp_path, monkeypatch, case):
    if case == "too large to broadcast":
        monkeypatch.setattr(scale, "BROADCAST_BYTES", -1)
        monkeypatch.setattr(scale, "PIECE_ROWS", 5)
    base_rows = (
        [] if case == "no rows" else with_edge_case_rows([*TEXTS, *["copy"] * 20])
    )
    rows = [
        (*row, ["web", "", None, "books"][i % 4]) for i, row in enumerate(base_rows)
    ]
    labels = [
        (-2, 1, 0),
        (0, 1, None),
        (0, 1, None),
        (1, 0, 1),
        (3, None, 1),
        (None, 1, 1),
        (999, 1, 1),
    ]
    make_df(spark, rows, "doc_id BIGINT, text STRING, source STRING").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    make_df(spark, labels, "doc_id BIGINT, quality INT, toxic INT").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    docs = [
        (row[2] or "", failed, row[0] in (-2, 0), row[0] in (1, 3))
        for row, failed in zip(rows, failures(rows))
    ]
    assert_same_rows(
        queries.audit_filter_orders(spark, str(tmp_path)),
        simulate_filter_orders(docs, list(permutations("ABCDE"))),
    )


def test_document_stats_accepts_arbitrary_passthrough_column_names(spark):
    stats_df = filter_audit.compute_document_stats(
        make_df(spark, [(1, "a a"), (2, "a a")]), "row", "a.b c", "n_words"
    )
    result_df = stats_df.select("doc_id", "row", "`a.b c`", "n_words", "is_copy")
    assert_same_rows(
        result_df, [(1, "extra", "extra", 2, False), (2, "extra", "extra", 2, True)]
    )


def test_audit_query_matches_duckdb_on_sample_tables(spark, sample_folder):
    conn = duckdb.connect()
    for table in ("documents", "labels"):
        conn.read_parquet(f"{sample_folder}/{table}.parquet").create_view(table)
    expected = conn.sql(queries_sql.FILTER_STEPS)
    result_df = queries.audit_filter_orders(spark, sample_folder)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())
    assert_scalable([result_df])


@pytest.mark.parametrize(
    "before",
    [[], ["wy", "xy"], ["wx", "xy", "yz"]],
    ids=["free", "constrained", "one order"],
)
def test_pair_overlaps_and_cheapest_orders_match_brute_force(spark, before):
    rng = random.Random(5)
    costs = {"w": 8, "x": 0.5}
    lattice = FilterLattice("wxyz", before)
    rows = [
        (rng.choice(["p", None]), *rng.choices([True, False, None], k=4))
        for _ in range(200)
    ]
    rows += [("all orders tie", False, False, False, False)] * 2
    docs_df = make_df(
        spark, rows, "part STRING, w BOOLEAN, x BOOLEAN, y BOOLEAN, z BOOLEAN"
    )
    edges_df = filter_audit.audit_edges(
        docs_df, {name: name for name in "wxyz"}, "part", {"price": "w"}, before
    )
    orders = {
        "".join(o)
        for o in permutations("wxyz")
        if all(o.index(a) < o.index(b) for a, b in before)
    }

    expected_overlaps, expected_cheapest = [], []
    for part in {row[0] for row in rows}:
        failure_sets = [
            {name for name, fails in zip("wxyz", row[1:]) if fails}
            for row in rows
            if row[0] == part
        ]
        remaining = {
            order[:n]: [doc for doc in failure_sets if doc.isdisjoint(order[:n])]
            for order in orders
            for n in range(4)
        }
        order_costs = (
            (
                sum(
                    costs.get(name, 1) * len(remaining[o[:n]])
                    for n, name in enumerate(o)
                ),
                o,
            )
            for o in orders
        )
        expected_cheapest.append((part, *min(order_costs)))
        for a, b in combinations("wxyz", 2):
            prefixes = [
                o.partition(a + b)[0]
                for o in orders
                if a + b in o and o.replace(a + b, b + a) in orders
            ]
            if overlaps := [
                sum({a, b} <= doc for doc in remaining[prefix]) for prefix in prefixes
            ]:
                expected_overlaps.append(
                    (
                        part,
                        a,
                        b,
                        min(overlaps),
                        max(overlaps),
                        sum(overlaps) / len(overlaps),
                    )
                )
    assert_same_rows(filter_audit.pair_overlaps(edges_df, lattice), expected_overlaps)
    cheapest_df = filter_audit.cheapest_orders(edges_df, lattice, costs)
    assert_same_rows(
        cheapest_df.selectExpr("part", "cost", "array_join(filters, '')"),
        expected_cheapest,
    )
    assert filter_audit.cheapest_orders(edges_df.limit(0), lattice).collect() == []
    for invalid_costs in ({"v": 1}, {"w": -1}, {"w": float("nan")}):
        with pytest.raises(ValueError, match="costs"):
            filter_audit.cheapest_orders(edges_df, lattice, invalid_costs)
