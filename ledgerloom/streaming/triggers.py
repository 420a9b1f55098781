"""Helpers for starting streaming queries that are checkpointed alongside their target tables."""

from collections.abc import Callable, Iterator, Mapping
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.sql import to_aliased_columns
from ledgerloom.operators.scale import measure, running_total_by_arrival
from ledgerloom.plans.common import Feed
from ledgerloom.session import prepare
from ledgerloom.sources.scratch import write_through
from ledgerloom.sources.warehouse import Change, Warehouse

BYTES_PER_TRIGGER = 16 << 30


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch of new or updated rows and its batch id."""
    prepare(stream_df.sparkSession)
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
        .start()
    )


class _Backlog:
    """The objects pending at stream start, each with the cumulative size of the files that arrived before its file.

    The folder and the file registry are read once, in the first micro-batch. By then the stream has done its
    own listing, so every object that it will emit is either in the backlog or already loaded.
    """

    def __init__(self, feed: Feed):
        self._feed, self._taken = feed, 0

    @cached_property
    def _objects(self) -> DataFrame:
        objects_df = self._feed.waiting().filter("modified_at IS NOT NULL")
        file_stats = measure(
            objects_df.groupBy("file_name").agg(
                *to_aliased_columns(received_at="max(arrived)", bytes="sum(size)")
            )
        )
        cumulative_df = running_total_by_arrival(file_stats, "through", "bytes")
        offsets_df = cumulative_df.selectExpr(
            "file_name", "through - bytes AS ahead", "through"
        )
        return write_through(
            objects_df.join(
                file_stats.for_join(offsets_df), "file_name"
            ).sortWithinPartitions("ahead")
        )

    def due(self, batch_df: DataFrame, max_bytes: int) -> Iterator[DataFrame]:
        """Yield all objects of the files referenced in ``batch_df`` and of any earlier files, each only once.

        Chunks are yielded in arrival order. All files in a chunk start within the same ``max_bytes`` range.
        """
        max_offset = (
            self._objects.join(batch_df, "stored_as", "left_semi")
            .selectExpr("max(ahead)")
            .scalar()
        )
        pending_df = self._objects.filter(col("ahead").between(self._taken, max_offset))
        chunks_df = pending_df.groupBy(
            expr(f"(ahead - {self._taken}) DIV {max_bytes}")
        ).agg(*to_aliased_columns(end="max(through)"))
        for end_offset in sorted(chunk.end for chunk in chunks_df.collect()):
            yield self._objects.filter(
                f"ahead >= {self._taken} AND ahead < {end_offset}"
            )
            self._taken = end_offset


def start_file_stream(
    feed: Feed,
    job: str,
    build_changes: Callable[[DataFrame], Mapping[str, Change]],
    files_per_trigger: int | None,
    bytes_per_trigger: int,
) -> StreamingQuery:
    """Start a query in which each micro-batch reads only its own files and publishes the changes for their records.

    The file source emits objects by modification time. This can split a multipart file across batches or disagree
    with the delivery log, so each micro-batch also loads the remaining parts of its files and any earlier files.
    """
    spark = feed.warehouse.spark
    backlog = _Backlog(feed)

    def ingest(objects_df: DataFrame) -> None:
        read_result = feed.inbox.read(objects_df)
        feed.publish(
            job,
            read_result,
            build_changes(read_result.records) if read_result.taken else {},
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        for objects_df in backlog.due(batch_df, bytes_per_trigger):
            ingest(objects_df)

    if feed.inbox.hidden(spark):
        # Hidden objects never trigger a micro-batch, but must still be reported.
        ingest(feed.waiting().filter("modified_at IS NULL"))
    return start(
        feed.inbox.arrivals(spark, bytes_per_trigger, files_per_trigger),
        feed.warehouse,
        feed.name,
        process_batch,
    )
