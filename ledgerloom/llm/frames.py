"""DataFrame helpers shared by the corpus operators."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ledgerloom.functions.sql import to_column_map, let, to_aliased_columns
from ledgerloom.llm.arrays import slices_by_size
from ledgerloom.operators.scale import null_safe_join, measure
from ledgerloom.sources.scratch import write_through

# Invalid UTF-8 bytes are read as the Unicode replacement character.
TEXT = "make_valid_utf8(CAST(text AS STRING))"

# Join key for attaching results to documents. The text hash distinguishes texts that share a doc_id.
ROW_KEY = {"doc_id": "CAST(doc_id AS BIGINT)", "variant": "hash(text)"}

# Bytes of text per NumPy call. The arrays allocated by a call take tens of times this size.
BATCH_BYTES = 1 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Kernel = Callable[..., pa.StructArray]


def _release_unused_memory() -> None:
    """Return unused memory to the OS. Workers are reused, so their allocators would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _apply_in_slices(
    kernel: Kernel, columns: Sequence[pa.Array], batch_bytes: int
) -> Iterator[pa.StructArray]:
    sizes = pc.binary_length(columns[0]).fill_null(0).to_numpy()
    for row_slice in slices_by_size(sizes, batch_bytes):
        yield kernel(*(column[row_slice] for column in columns))
    _release_unused_memory()


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that each hold about ``batch_bytes`` of the given string or binary column."""
    for batch in batches:
        for row_slice in slices_by_size(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), batch_bytes
        ):
            yield batch[row_slice]
        _release_unused_memory()


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def annotate(
    docs: DataFrame,
    kernel: Kernel,
    schema: str,
    *inputs: Column | str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns computed by ``kernel(texts, *inputs)``. Only the kernel's inputs are serialized to Python."""
    spark_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = [
            chunk.cast(arrow_type)
            for chunk in _apply_in_slices(kernel, columns, batch_bytes)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic, or a filter on its output would be pushed down and run the kernel twice.
    result = arrow_udf(process_batch, spark_type).asNondeterministic()(
        F.expr(TEXT), *inputs
    )
    result_col = unique_column_name(docs, "result")
    return (
        docs.withColumn(result_col, result)
        .withColumns({n: col(result_col)[n] for n in spark_type.names})
        .drop(result_col)
    )


def flat_map_documents(
    docs: DataFrame,
    kernel: Kernel,
    schema: str,
    *inputs: Column | str,
    batch_bytes: int = BATCH_BYTES,
):
    """Return the rows produced by ``kernel(texts, *inputs)``, zero or more per document."""
    spark_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _apply_in_slices(kernel, batch.columns, batch_bytes):
                yield pa.RecordBatch.from_struct_array(rows.cast(arrow_type))

    return docs.select(F.expr(TEXT), *inputs).mapInArrow(process_partition, spark_type)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the row key and text of documents whose ``doc_id`` and ``text`` are both non-null."""
    return docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        *to_aliased_columns(**ROW_KEY), "text"
    )


def attach(
    docs: DataFrame, annotations: DataFrame, column: str, distinct: bool = False
) -> tuple[DataFrame, str]:
    """Left-join a column of ``annotations`` on the row key, returning the result and the column's unique name.

    The key is computed before the join, so the text is shuffled only if it is used downstream.
    With ``distinct``, the result is deduplicated by row key.
    """
    join_key = {
        unique_column_name(docs, f"own_{name}"): expr for name, expr in ROW_KEY.items()
    }
    output_col = unique_column_name(docs, column)
    joined = docs.withColumns(to_column_map(**join_key)).join(
        annotations.select(*ROW_KEY, column).toDF(*join_key, output_col),
        list(join_key),
        "left",
    )
    return (joined.dropDuplicates(list(join_key)) if distinct else joined).drop(
        *join_key
    ), output_col


def attach_sparse(
    docs: DataFrame, annotations: DataFrame, column: str
) -> tuple[DataFrame, str]:
    """Like :func:`attach`, but for sparse annotations. Avoids shuffling documents that have none."""
    measured = measure(annotations, store)
    if measured.is_small:
        return attach(docs, measured.for_join(), column)
    candidates, unmatched = measured.sieve(docs, [ROW_KEY["doc_id"]])
    joined, output_col = attach(candidates, measured.rows, column)
    return joined.union(unmatched.withColumn(output_col, lit(None))), output_col


def store(rows: DataFrame) -> DataFrame:
    """Materialize the rows to the shared scratch directory and delete their shuffle files immediately.

    A multi-step job then needs disk space only for its largest step, not for all steps combined.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return write_through(rows)
    finally:
        if previous_value != "true":
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def salt_by_weight(
    rows: DataFrame, key: Sequence[str], weight: str, max_weight: int, spread_by: str
) -> DataFrame:
    """Add a salt column, ``piece``, that hashes each key's rows into buckets of at most about ``max_weight``."""
    skewed_keys = (
        rows.groupBy(*key)
        .agg(*to_aliased_columns(pieces=f"ceil(sum({weight}) / {max_weight})"))
        .where("pieces > 1")
    )
    salt = F.expr(f"pmod(xxhash64({spread_by}), coalesce(pieces, 1))")
    return (
        null_safe_join(rows, skewed_keys, key, "left")
        .withColumn("piece", salt)
        .drop("pieces")
    )


def with_first_occurrence(
    rows: DataFrame, key: Sequence[str], *fields: str, how: str = "inner"
) -> DataFrame:
    """Add ``first``, the minimum struct of ``fields`` per key, to rows with a duplicate key.

    Partial aggregation shuffles one row per key per task, and adaptive query execution splits skewed keys in the join.
    """
    first_occurrences = rows.groupBy(*key).agg(
        *to_aliased_columns(
            first=f"min(struct({', '.join(fields)}))", occurrences="count(*)"
        )
    )
    return null_safe_join(
        rows, first_occurrences.where("occurrences > 1").drop("occurrences"), key, how
    )


def prefix_scan(array_expr: str, operation: str) -> str:
    """Build SQL for an O(n log n) inclusive prefix scan, given an associative ``operation`` on ``{0}`` and ``{1}``."""
    combine_expr = operation.format("so_far[place - shiftleft(1, step)]", "own")
    merge_expr = f"transform(so_far, (own, place) -> IF(place < shiftleft(1, step), own, {combine_expr}))"
    steps_expr = "sequence(0, CAST(log2(size(terms) + 1) AS INT))"
    return let(
        f"aggregate({steps_expr}, terms, (so_far, step) -> {merge_expr})",
        terms=array_expr,
    )
