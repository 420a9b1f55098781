"""Skew-tolerant operators that stay parallel when one file, document or key holds much of the data."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from ledgerloom.functions.sql import to_column_map, to_aliased_columns
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import BLOCK_BITS

BROADCAST_BYTES = 32 << 20
PIECE_ROWS = 250_000
# Bloom filter size in 64-bit words. With 20 million keys, the false positive rate is about 1 in 12.
FILTER_WORDS = 1 << 21

# Add this salt to a grouping key to spread a skewed group over up to 4096 tasks. Adjacent lines
# share a salt, so a typical document is not split.
LINE_SALT = "pmod(hash(shiftright(line_id, 12)), 4096)"

_ID_BUCKETS = 4096


def _row_bytes_expr(schema: StructType, path: str = "") -> str:
    sizes = [f"{8 * len(schema)}L"]
    for column in schema:
        if isinstance(column.dataType, StructType):
            sizes.append(_row_bytes_expr(column.dataType, f"{path}`{column.name}`."))
        elif isinstance(column.dataType, StringType | BinaryType | ArrayType | MapType):
            sizes.append(
                f"coalesce(octet_length(CAST({path}`{column.name}` AS STRING)), 0)"
            )
    return " + ".join(sizes)


def _size_aggregates(rows: DataFrame) -> list[Column]:
    return to_aliased_columns(
        row_count="count(*)",
        total_bytes=f"coalesce(sum({_row_bytes_expr(rows.schema)}), 0)",
    )


def estimate_table_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate: the table's total file size, or a very large value if unknown."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def null_safe_join(
    rows: DataFrame, groups: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``groups`` on ``key``, treating null keys as equal.

    Adaptive query execution splits a skewed key only if both sides come directly from a shuffle. A plain
    join would reuse the partitioning of the aggregation that produced ``groups``, which prevents the split.
    """
    aliases = {column: f"group_{column}" for column in key}
    join_condition = " AND ".join(
        f"{column} <=> {alias}" for column, alias in aliases.items()
    )
    return rows.join(
        groups.withColumnsRenamed(aliases), expr(join_condition), how
    ).drop(*aliases.values())


def salted_join(
    rows: DataFrame, groups: DataFrame, key: Sequence[str], how: str, spread_by: str
) -> DataFrame:
    """Join like :func:`null_safe_join`, but first count the rows per key and salt the skewed keys.

    Rows with a skewed key are salted by a hash of ``spread_by``, and their group is replicated for each
    salt value. Other keys are not replicated, and there is at most one skewed key per ``PIECE_ROWS`` rows.
    """
    salt_counts = rows.groupBy(*key).agg(
        *to_aliased_columns(key_pieces=f"ceil(count(*) / {PIECE_ROWS})")
    )
    skewed_keys = measure(salt_counts.filter("key_pieces > 1"))
    if not skewed_keys.count:
        return null_safe_join(rows, groups, key, how)

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            null_safe_join(df, skewed_keys.for_join(), key, "left")
            .withColumn("key_piece", expr(salt_expr))
            .drop("key_pieces")
        )

    salted_rows = add_salt(
        rows, f"pmod(xxhash64({spread_by}), coalesce(key_pieces, 1))"
    )
    replicated_groups = add_salt(
        groups, "explode(sequence(0, coalesce(key_pieces, 1) - 1))"
    )
    return null_safe_join(
        salted_rows, replicated_groups, [*key, "key_piece"], how
    ).drop("key_piece")


@dataclass(frozen=True)
class MeasuredFrame:
    """A materialized DataFrame with its row count, estimated size and other observed metrics (``figures``)."""

    rows: DataFrame
    count: int
    total_bytes: int
    figures: dict[str, Any]

    @property
    def is_small(self) -> bool:
        return self.total_bytes <= BROADCAST_BYTES

    def for_join(self, derived: DataFrame | None = None) -> DataFrame:
        """Return the rows, or a ``derived`` DataFrame that is no larger, with a broadcast hint if small enough."""
        df = self.rows if derived is None else derived
        return broadcast(df) if self.is_small else df

    def attach(
        self,
        rows: DataFrame,
        derived: DataFrame,
        key: Sequence[str],
        how: str = "inner",
        *,
        spread_by: str,
    ) -> DataFrame:
        """Join ``derived`` to possibly skewed ``rows``, broadcasting if this frame is small and salting otherwise."""
        if self.is_small:
            return null_safe_join(rows, broadcast(derived), key, how)
        return salted_join(rows, derived, key, how, spread_by)

    def prefilter(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Filter ``rows`` to this frame's keys without a shuffle. The result may include false positives."""
        if self.is_small:
            return rows.join(broadcast(self.rows), list(key), "left_semi")
        return self.sieve(rows, key)[0]

    def sieve(self, rows: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches for this frame's keys, without a shuffle.

        Uses a fixed-size Bloom filter. The false positive rate grows with the number of keys,
        but there are no false negatives.
        """
        key_hash = f"xxhash64({', '.join(key)})"
        bit_mask = " | ".join(
            f"shiftleft(1L, CAST(shiftright({key_hash}, {shift}) & 63 AS INT))"
            for shift in (40, 48)
        )
        word_index = f"pmod({key_hash}, {FILTER_WORDS})"
        bloom_filter = self.rows.groupBy(
            *to_aliased_columns(filter_word=word_index)
        ).agg(*to_aliased_columns(unset_bits=f"~bit_or({bit_mask})"))
        might_contain = (expr(word_index) == bloom_filter["filter_word"]) & (
            expr(bit_mask).bitwiseAND(bloom_filter["unset_bits"]) == 0
        )
        return rows.join(
            broadcast(bloom_filter), might_contain, "left_semi"
        ), rows.join(broadcast(bloom_filter), might_contain, "left_anti")


def measure(
    rows: DataFrame,
    store: Callable[[DataFrame], DataFrame] = materialize,
    /,
    **aggregates: str,
) -> MeasuredFrame:
    """Materialize ``rows``, collecting the row count, estimated size and any ``aggregates`` in the same pass."""
    observation = Observation()
    rows = store(
        rows.observe(
            observation, *_size_aggregates(rows), *to_aliased_columns(**aggregates)
        )
    )
    metrics = dict(observation.get)
    return MeasuredFrame(
        rows, metrics.pop("row_count"), metrics.pop("total_bytes"), metrics
    )


def measure_materialized(rows: DataFrame) -> MeasuredFrame:
    """Compute the row count and estimated size of an already materialized DataFrame without copying it."""
    return MeasuredFrame(rows, *rows.agg(*_size_aggregates(rows)).first(), {})


def running_total(
    rows: DataFrame, name: str, value: str, per: Sequence[str]
) -> DataFrame:
    """Add an inclusive running total of ``value``, ordered by ``block`` and ``ordinal``.

    Each block is summed independently and offset by the total of the preceding blocks, so no task holds
    more than one block of a group. When there are many blocks, as with sparse IDs, the block totals are
    summed recursively in coarser blocks.
    """
    partition_by = ", ".join(per)
    block_totals = measure(
        rows.groupBy(*per, "block").agg(*to_aliased_columns(in_block=f"sum({value})")),
        low="min(block)",
        high="max(block)",
    )
    if (
        block_totals.count > PIECE_ROWS
        and (block_totals.figures["high"] - block_totals.figures["low"]) >> BLOCK_BITS
    ):
        coarse_blocks = block_totals.rows.withColumns(
            to_column_map(ordinal="block", block=f"shiftright(block, {BLOCK_BITS})")
        )
        cumulative_totals = running_total(
            coarse_blocks, "through", "in_block", per
        ).withColumns(to_column_map(block="ordinal"))
    else:
        cumulative_totals = block_totals.rows.withColumns(
            to_column_map(
                through=f"sum(in_block) OVER (PARTITION BY {partition_by} ORDER BY block)"
            )
        )
    block_offsets = block_totals.for_join(
        cumulative_totals.selectExpr(*per, "block", "through - in_block AS earlier")
    )
    within_block_sum = f"sum({value}) OVER (PARTITION BY {partition_by}, block ORDER BY ordinal ROWS UNBOUNDED PRECEDING)"
    rows_with_offsets = rows.join(block_offsets, [*per, "block"])
    return rows_with_offsets.withColumn(
        name, expr(f"earlier + {within_block_sum}")
    ).drop("earlier")


def running_count(
    records: DataFrame,
    name: str,
    where: str = "true",
    per: Sequence[str] = ("file_name",),
) -> DataFrame:
    """Add an inclusive running count of the records that satisfy ``where``."""
    return running_total(records, name, f"IF({where}, 1L, 0L)", per)


def assign_range_blocks(rows: MeasuredFrame, *order: str) -> DataFrame:
    """Add a ``block`` ID by range partitioning on ``order``, with up to about ``PIECE_ROWS`` rows per block."""
    if rows.count <= PIECE_ROWS:
        return rows.rows.withColumns(to_column_map(block="0"))
    partitioned = rows.rows.repartitionByRange(-(-rows.count // PIECE_ROWS), *order)
    return materialize(
        partitioned.withColumns(to_column_map(block="spark_partition_id()"))
    )


def running_total_by_arrival(
    files: MeasuredFrame, name: str, value: str, where: str = "true"
) -> DataFrame:
    """Filter ``files`` and add an inclusive running total of ``value``, ordered by ``received_at`` and ``file_name``.

    The window is partitioned by day and range block, which splits up days with very many files.
    """
    selected_files = assign_range_blocks(files, "received_at", "file_name").filter(
        where
    )
    selected_files = selected_files.withColumns(
        to_column_map(run="struct(block, CAST(received_at AS DATE) AS day)")
    )
    partition_totals = (
        selected_files.groupBy("run")
        .agg(*to_aliased_columns(total=f"sum({value})"))
        .selectExpr("collect_list(struct(run, total))")
    )
    partition_offset = "aggregate(runs, 0L, (total, other) -> total + IF(other.run < run, other.total, 0))"
    within_partition_sum = (
        f"sum({value}) OVER (PARTITION BY run ORDER BY received_at, file_name)"
    )
    return selected_files.withColumn("runs", partition_totals.scalar()).withColumn(
        name, expr(f"{partition_offset} + {within_partition_sum}")
    )


def with_new_ids(
    rows: DataFrame, name: str, key: Sequence[str], last_id: Column
) -> DataFrame:
    """Assign each row a unique, deterministic ID greater than ``last_id``. ``key`` must be unique.

    Rows are numbered within hash buckets whose IDs interleave, which avoids a global sort.
    """
    key_columns = ", ".join(key)
    id_offset = f"(row_number() OVER (PARTITION BY lane ORDER BY {key_columns}) - 1L) * {_ID_BUCKETS} + lane"
    bucketed = rows.withColumns(
        {
            "lane": expr(f"pmod(xxhash64({key_columns}), {_ID_BUCKETS})"),
            "last_id": last_id,
        }
    )
    return bucketed.withColumn(
        name, expr(f"coalesce(last_id, 0) + 1 + {id_offset}")
    ).drop("lane", "last_id")


def with_prefixes(rows: DataFrame, column: str, lookup: DataFrame) -> DataFrame:
    """Explode ``column`` into one row per ``prefix`` whose length matches a value of that column in ``lookup``.

    This turns a "starts with" match into an equi-join.
    """
    lengths = lookup.selectExpr(f"collect_set(length({column}))").scalar()
    prefixes = f"transform(filter(lengths, n -> n <= length({column})), n -> substr({column}, 1, n))"
    return (
        rows.withColumn("lengths", lengths)
        .withColumn("prefix", expr(f"explode({prefixes})"))
        .drop("lengths")
    )
