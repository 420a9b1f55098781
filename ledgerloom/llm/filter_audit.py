"""Audit how many documents each filter in a cleaning pipeline removes, for every possible filter order.

What a filter removes depends on which filters ran before it, but not on their order. The subsets of
filters therefore form a lattice in which each edge applies one more filter, and each order is a path
from the empty set to the full set. Documents are counted once per edge. The number of orders through
an edge (paths to its source times paths from its target) is its weight in the filter's Shapley value.
The same edges also give the per-step counts of any order, the pairwise overlaps between filters and
the lowest-cost order.
"""

import math
from collections.abc import Collection, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.functions.sql import to_column_map, lit, to_aliased_columns
from ledgerloom.llm.frames import TEXT, quoted, store
from ledgerloom.operators.scale import measure

MAX_FILTERS = 10
MAX_LISTED_ORDERS = 50_000

# Failure conditions of five common filters, as SQL predicates on the output of ``compute_document_stats``.
COMMON_FILTERS = {
    "A": "n_words < 50",
    "B": "100 * n_distinct_words < 65 * n_words",
    "C": "100 * n_capitals > 5 * n_code_points",
    "D": "has_symbol",
    "E": "is_copy",
}

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#$%&*|]"


class FilterLattice:
    """A lattice whose paths are the valid filter orders. A *state* is a bitmask of the filters applied so far.

    ``before`` lists pairs of filters that must run in that order. ``reaching[state]`` counts the
    paths from the start to a state, and ``leaving[state]`` counts the paths from that state to the end.
    """

    def __init__(self, names: Sequence[str], before: Collection[tuple[str, str]] = ()):
        if not 0 < len(set(names)) == len(names) <= MAX_FILTERS:
            raise ValueError(f"Name from 1 to {MAX_FILTERS} different filters")
        self.names = list(names)
        self.full = (1 << len(names)) - 1
        prerequisites = [0] * len(names)
        for first, second in before:
            prerequisites[self.names.index(second)] |= 1 << self.names.index(first)
        allowed_edges = [
            (state, filter_idx)
            for state in range(self.full)
            for filter_idx, required_mask in enumerate(prerequisites)
            if not state >> filter_idx & 1 and state & required_mask == required_mask
        ]
        self.reaching, self.leaving = [1] + [0] * self.full, [0] * self.full + [1]
        for state, filter_idx in allowed_edges:
            self.reaching[state | 1 << filter_idx] += self.reaching[state]
        for state, filter_idx in reversed(allowed_edges):
            self.leaving[state] += self.leaving[state | 1 << filter_idx]
        if not self.leaving[0]:
            raise ValueError("No order of the filters meets all the constraints")
        path_counts = {
            (state, i): self.reaching[state] * self.leaving[state | 1 << i]
            for state, i in allowed_edges
        }
        self.edges = {edge: count for edge, count in path_counts.items() if count}

    def paths(self, state: int = 0) -> Iterator[list[tuple[int, int]]]:
        """Yield each path from ``state`` to the final state as a list of edges."""
        if state == self.full:
            yield []
        for filter_idx in range(len(self.names)):
            if (state, filter_idx) in self.edges:
                yield from (
                    [(state, filter_idx), *rest]
                    for rest in self.paths(state | 1 << filter_idx)
                )


def compute_document_stats(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``passthrough_cols`` and the stats used by ``COMMON_FILTERS``.

    Null text is treated as empty. ``is_copy`` is true if a document with a smaller id has the same text,
    compared by SHA-256. Rows tied for the smallest id are all originals, and a row with a null id is
    neither a duplicate nor the original of one. A stat overwrites a passthrough column of the same name.
    """
    tokenized = docs.select(
        struct(*map(quoted, dict.fromkeys(["doc_id", *passthrough_cols]))).alias("row"),
        *to_aliased_columns(
            content=f"coalesce({TEXT}, '')",
            digest="unhex(sha2(coalesce(string(text), ''), 256))",
        ),
    ).withColumns(to_column_map(words=f"regexp_extract_all(content, {lit(_WORD)}, 0)"))
    stat_exprs = {
        "n_words": "bigint(size(words))",
        "n_distinct_words": "bigint(size(array_distinct(words)))",
        "n_capitals": "bigint(regexp_count(content, '[A-Z]'))",
        "n_code_points": "bigint(length(content))",
        "has_symbol": f"content RLIKE {lit(_SYMBOL)}",
    }
    stats = store(tokenized.select("row", "digest", *to_aliased_columns(**stat_exprs)))
    id_ranges = stats.groupBy("digest").agg(
        *to_aliased_columns(first_id="min(row.doc_id)", last_id="max(row.doc_id)")
    )
    duplicates = measure(id_ranges.where("first_id < last_id").drop("last_id"), store)
    joined = duplicates.attach(
        stats, duplicates.rows, ["digest"], "left", spread_by="row.doc_id"
    )
    row = joined["row"].withField("is_copy", expr("(row.doc_id > first_id) IS TRUE"))
    for name in stat_exprs:
        row = row.withField(name, joined[name])
    return joined.select(row.alias("row")).select("row.*")


def _count_passing_by_state(
    docs: DataFrame, filters: Mapping[str, str], part: str, conditions: Sequence[str]
) -> DataFrame:
    """Count the documents that pass all filters of each state, as one state-indexed array per part and condition.

    Documents are grouped by the exact set of filters they pass. Each count is then added to all
    subsets of that set, one filter at a time (a superset-sum transform).
    """
    passed_mask = " + ".join(
        f"IF(({predicate}) IS TRUE, 0, {1 << i})"
        for i, predicate in enumerate(filters.values())
    )
    count_exprs = ", ".join(f"count_if(counted[{i}])" for i in range(len(conditions)))
    flag_exprs = ", ".join(f"({condition}) IS TRUE" for condition in conditions)
    by_part = (
        docs.select(
            *to_aliased_columns(
                part=part, passed=passed_mask, counted=f"array({flag_exprs})"
            )
        )
        .groupBy("part", "passed")
        .agg(*to_aliased_columns(tallies=f"array({count_exprs})"))
        .groupBy("part")
        .agg(
            *to_aliased_columns(
                tallies="map_from_entries(collect_list(struct(passed, tallies)))"
            )
        )
    )
    exact_counts = f"transform(sequence(0, {(1 << len(filters)) - 1}), state -> coalesce(tallies[state][kind], 0L))"
    with_bit = "state | shiftleft(1, bit)"
    merge_expr = f"transform(sums, (own, state) -> IF(state = {with_bit}, own, own + sums[{with_bit}]))"
    superset_sums = f"aggregate(sequence(0, {len(filters) - 1}), {exact_counts}, (sums, bit) -> {merge_expr})"
    return by_part.selectExpr(
        "part",
        f"transform(sequence(0, {len(conditions) - 1}), kind -> {superset_sums}) AS survivors",
    )


def audit_edges(
    docs: DataFrame,
    filters: Mapping[str, str],
    part: str = "''",
    losses: Mapping[str, str] | None = None,
    before: Collection[tuple[str, str]] = (),
) -> DataFrame:
    """Return one row per ``part`` and edge: a ``state``, the ``filter`` applied and the number of ``orders`` using it.

    ``filters`` maps filter names to SQL failure conditions, and ``part`` is the SQL expression to group by.
    ``losses`` maps extra column names to conditions; each column counts the removed documents that match.
    The other counts are ``kept`` (remaining after the edge), ``removed`` (dropped on it), ``redundant``
    (failing the filter but already removed), ``unique_fails`` (failing only this filter) and ``shapley``
    (the filter's removals summed over all orders; divide by the number of orders for its Shapley value).

    Null conditions count as false, null parts form one group, and duplicate rows are each counted. Every part
    includes all edges, even with zero counts, and empty input yields no rows. Unreferenced columns are ignored.
    """
    lattice, losses = FilterLattice(list(filters), before), losses or {}
    edge_structs = ", ".join(
        f"struct({state} AS state, {lit(lattice.names[filter_idx])} AS filter, {1 << filter_idx} AS bit, {num_orders}L AS orders)"
        for (state, filter_idx), num_orders in lattice.edges.items()
    )

    def build_removed_expr(state: str, condition_idx: int = 0) -> str:
        return f"(survivors[{condition_idx}][{state}] - survivors[{condition_idx}][({state}) | bit])"

    count_cols = to_aliased_columns(
        kept="survivors[0][state | bit]",
        removed=build_removed_expr("state"),
        redundant=f"{build_removed_expr('0')} - {build_removed_expr('state')}",
        unique_fails=build_removed_expr(f"{lattice.full} - bit"),
        **{
            name: build_removed_expr("state", condition_idx)
            for condition_idx, name in enumerate(losses, 1)
        },
    )
    return (
        _count_passing_by_state(docs, filters, part, ["true", *losses.values()])
        .selectExpr("*", f"inline(array({edge_structs}))")
        .select("part", "state", "filter", "orders", *count_cols)
        .withColumns(
            to_column_map(
                shapley="sum(orders * removed) OVER (PARTITION BY part, filter)"
            )
        )
    )


def shapley_values(edges: DataFrame) -> DataFrame:
    """Compute ``least_removed``, ``most_removed`` and ``shapley_value`` over all orders, per part and filter."""
    min_max_cols = to_aliased_columns(
        least_removed="min(removed)", most_removed="max(removed)"
    )
    return edges.groupBy("part", "filter").agg(
        *min_max_cols, *to_aliased_columns(shapley_value="max(shapley) / sum(orders)")
    )


def _create_broadcast_table(df: DataFrame, rows: list[dict], schema: str) -> DataFrame:
    """Create a lattice lookup table in ``df``'s session with a broadcast hint. ``MAX_FILTERS`` bounds its size."""
    table = pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))
    return broadcast(df.sparkSession.createDataFrame(table))


def pair_overlaps(edges: DataFrame, lattice: FilterLattice) -> DataFrame:
    """Count, per part, the documents that fail both ``filter`` and ``other`` and are removed by whichever runs first.

    Only orders in which the two filters are adjacent and can be swapped are considered. ``overlap`` is the
    mean over those orders, which without constraints is the Shapley interaction index of the kept count.
    ``least_overlap`` and ``most_overlap`` are the minimum and maximum. Pairs that cannot be swapped are omitted.
    """
    swap_rows = [
        {
            "state": state | other_applied << other_idx,
            "filter": lattice.names[filter_idx],
            "other": lattice.names[other_idx],
        }
        | {
            "start": state,
            "sign": -1 if other_applied else 1,
            "swaps": lattice.reaching[state] * lattice.leaving[end_state],
        }
        for state, filter_idx in lattice.edges
        for other_idx in range(filter_idx + 1, len(lattice.names))
        if (state, other_idx) in lattice.edges
        for end_state in [state | 1 << filter_idx | 1 << other_idx]
        for other_applied in (0, 1)
    ]
    swap_edges = _create_broadcast_table(
        edges,
        swap_rows,
        "state INT, filter STRING, other STRING, start INT, sign INT, swaps BIGINT",
    )
    pair_key = ["part", "filter", "other"]
    joined = edges.select("part", "state", "filter", "removed").join(
        swap_edges, ["state", "filter"]
    )
    overlaps = joined.groupBy(*pair_key, "start", "swaps").agg(
        *to_aliased_columns(shared="sum(sign * removed)")
    )
    aggregations = to_aliased_columns(
        least_overlap="min(shared)",
        most_overlap="max(shared)",
        overlap="sum(swaps * shared) / sum(swaps)",
    )
    return overlaps.groupBy(*pair_key).agg(*aggregations)


def cheapest_orders(
    edges: DataFrame, lattice: FilterLattice, costs: Mapping[str, float] | None = None
) -> DataFrame:
    """Return the lowest-cost order of ``filters`` and its ``cost`` for each part.

    ``costs`` gives each filter's cost per input document (default 1). Ties are broken lexicographically by
    filter name. This is solved as a shortest path through the lattice, so orders are never enumerated.
    """
    unit_costs = dict.fromkeys(lattice.names, 1) | dict(costs or {})
    if len(unit_costs) > len(lattice.names) or not all(
        0 <= cost < math.inf for cost in unit_costs.values()
    ):
        raise ValueError(
            "Give costs only for the filters of the lattice, finite and not negative"
        )
    cost_rows = [
        {"filter": name, "bit": 1 << i, "price": float(cost)}
        for i, (name, cost) in enumerate(unit_costs.items())
    ]
    weighted_edges = edges.select("part", "state", "filter", "kept", "removed").join(
        _create_broadcast_table(
            edges, cost_rows, "filter STRING, bit INT, price DOUBLE"
        ),
        "filter",
    )
    by_part = (
        weighted_edges.groupBy("part", *to_aliased_columns(target="state | bit"))
        .agg(
            *to_aliased_columns(
                entering="collect_list(struct(state, filter, price * (kept + removed) AS cost))"
            )
        )
        .groupBy("part")
        .agg(
            *to_aliased_columns(
                entering="map_from_entries(collect_list(struct(target, entering)))"
            )
        )
    )
    path_expr = "struct(best[e.state].cost + e.cost AS cost, array_append(best[e.state].filters, e.filter) AS filters)"
    merge_expr = (
        f"array_append(best, array_min(transform(entering[target], e -> {path_expr})))"
    )
    initial_expr = "CAST(array(struct(0, array())) AS ARRAY<STRUCT<cost DOUBLE, filters ARRAY<STRING>>>)"
    shortest_path = f"aggregate(sequence(1, {lattice.full}), {initial_expr}, (best, target) -> {merge_expr})[{lattice.full}]"
    return by_part.selectExpr("part", f"inline(array({shortest_path}))").select(
        "part", "filters", "cost"
    )


def expand_steps_by_order(
    edges: DataFrame, lattice: FilterLattice, separator: str = ""
) -> DataFrame:
    """Expand each edge to one row per order that uses it, adding ``filter_order`` and a 1-based ``step``."""
    if lattice.leaving[0] > MAX_LISTED_ORDERS:
        raise ValueError(
            f"{lattice.leaving[0]} orders are too many to list; constrain them, or use the edges"
        )
    step_rows = [
        {
            "filter_order": order,
            "step": step,
            "state": state,
            "filter": lattice.names[filter_idx],
        }
        for path in lattice.paths()
        for order in [
            separator.join(lattice.names[filter_idx] for _, filter_idx in path)
        ]
        for step, (state, filter_idx) in enumerate(path, 1)
    ]
    schema = "filter_order STRING, step INT, state INT, filter STRING"
    steps = broadcast(
        edges.sparkSession.createDataFrame(pa.Table.from_pylist(step_rows), schema)
    )
    count_cols = (
        name
        for name in edges.columns
        if name not in ("part", "state", "filter", "orders")
    )
    return edges.join(steps, ["state", "filter"]).select(
        "part", "filter_order", "step", *count_cols, "filter"
    )
