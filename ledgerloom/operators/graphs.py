"""Graph algorithms for files linked by dependency chains of arbitrary length."""

import sys
from collections.abc import Iterable, Iterator
from graphlib import TopologicalSorter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from ledgerloom.functions.sql import is_in, to_aliased_columns
from ledgerloom.operators.scale import null_safe_join, measure
from ledgerloom.sources.scratch import create_scratch_folder, write_through

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum size of an edge set that is processed in a single task.
TASK_BYTES = 16 << 20

_DEPTHS = "node STRING, depth BIGINT, block BIGINT"


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(*to_aliased_columns(low="high")).agg(
        *to_aliased_columns(least="min(low)")
    )
    return null_safe_join(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(*to_aliased_columns(least="min(low)"))
    return null_safe_join(edges, min_neighbours, ["high"]).selectExpr(
        "IF(low = least, high, low) AS high",
        "least AS low",
        "moved OR low <> least AS moved",
    )


def _compute_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's connected components in memory, using min-root hooking and pointer jumping."""
    edges = pa.Table.from_batches(batches)
    nodes = pc.unique(
        pa.chunked_array(edges["high"].chunks + edges["low"].chunks)
    ).sort()
    endpoints = np.stack([pc.index_in(edges[name], nodes) for name in ("high", "low")])
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    yield pa.record_batch({"high": nodes.take(leaves), "low": nodes.take(root[leaves])})


def connected_components(edges: DataFrame) -> DataFrame:
    """Return an edge from each non-root node to the minimum node of its connected component.

    Input edges must go from ``high`` to a smaller ``low``. Uses the alternating algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
    grows, and a path of n nodes takes about log n iterations. Once the edges fit within
    ``TASK_BYTES``, a single task finishes the computation.
    """
    graph = measure(edges, write_through)
    while graph.count:
        edges = graph.rows.select("high", "low")
        if graph.figures.get("moved") == 0:
            return edges
        if graph.total_bytes <= TASK_BYTES:
            return write_through(
                edges.coalesce(1).mapInArrow(_compute_local_components, edges.schema)
            )
        next_edges = (
            _small_star(_large_star(edges))
            .groupBy("high", "low")
            .agg(*to_aliased_columns(moved="bool_or(moved)"))
        )
        graph = measure(next_edges, write_through, moved="count_if(moved)")
    return graph.rows


def _compute_block_depths(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute node depths from topologically sorted edges, keeping one block's depths in memory at a time."""

    def to_record_batch(block: int | None, depths: dict[str, int]) -> pa.RecordBatch:
        columns = {
            "node": list(depths),
            "depth": list(depths.values()),
            "block": [block] * len(depths),
        }
        return pa.record_batch(
            columns,
            pa.schema({"node": pa.string(), "depth": pa.int64(), "block": pa.int64()}),
        )

    current_block, depths = None, {}
    for batch in batches:
        columns = (
            batch[name].to_pylist()
            for name in ("block", "node", "parent", "parent_depth")
        )
        for block, node, parent, parent_depth in zip(*columns):
            if block != current_block:
                yield to_record_batch(current_block, depths)
                current_block, depths = block, {}
            depths[node] = max(
                depths.get(node, 0), depths.get(parent, parent_depth) + 1
            )
    yield to_record_batch(current_block, depths)


def _walk(edges: DataFrame) -> DataFrame:
    sorted_edges = (
        edges.repartition("block").sortWithinPartitions("block", "place").drop("place")
    )
    return sorted_edges.mapInArrow(_compute_block_depths, _DEPTHS)


def longest_path_lengths(edges: DataFrame, blocks: int) -> DataFrame:
    """Return the ``depth`` of each ``node`` with a ``parent``: the node count of the longest path ending at it.

    Each edge includes its node's topological position (``place``), the bounded-size ``block`` that
    contains the node, and the ``parent_block``. Blocks whose dependencies are complete are processed
    in parallel, reading only the depths of those dependencies. Cross-block edges are pre-aggregated
    to one per node before they reach a task.
    """

    def select_intra_block_edges(df: DataFrame) -> DataFrame:
        return df.filter("parent_block = block").selectExpr(
            "block", "place", "node", "parent", "1L AS parent_depth"
        )

    if blocks == 1:
        return _walk(select_intra_block_edges(edges)).drop("block")
    spark = edges.sparkSession
    scratch_dir = create_scratch_folder(edges.sparkSession)
    edges.hint("rebalance", "block").write.partitionBy("block").parquet(
        f"{scratch_dir}/edges"
    )
    edges = spark.read.schema(edges.schema).parquet(f"{scratch_dir}/edges")
    dependencies = dict(
        edges.groupBy("block")
        .agg(*to_aliased_columns(needs="collect_set(nullif(parent_block, block))"))
        .collect()
    )
    sorter = TopologicalSorter(dependencies)
    computed_depths = spark.createDataFrame([], _DEPTHS).limit(0)
    sorter.prepare()
    while ready := sorter.get_ready():
        ready_edges = edges.filter(is_in("block", ready))
        parent_blocks = {dep for block in ready for dep in dependencies.get(block, ())}
        parent_depths = computed_depths.filter(
            is_in("block", parent_blocks)
        ).selectExpr("node AS parent", "depth")
        cross_block_edges = ready_edges.filter("parent_block <> block").join(
            parent_depths, "parent", "left"
        )
        seed_depths = cross_block_edges.groupBy("block", "place", "node").agg(
            *to_aliased_columns(parent_depth="coalesce(max(depth), 1)")
        )
        depths = _walk(
            select_intra_block_edges(ready_edges).unionByName(
                seed_depths, allowMissingColumns=True
            )
        )
        depths.write.mode("append").partitionBy("block").parquet(
            f"{scratch_dir}/depths"
        )
        computed_depths = spark.read.schema(_DEPTHS).parquet(f"{scratch_dir}/depths")
        sorter.done(*ready)
    return computed_depths.drop("block")
