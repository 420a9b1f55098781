"""Daily counts of stuck card requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.sql import to_aliased_columns
from ledgerloom.operators.cards import (
    summarize_daily_requests,
    count_daily_requests,
    deduplicate_stuck_requests,
)
from ledgerloom.plans.common import load_master_data
from ledgerloom.settings import Run
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.warehouse import Replace, Warehouse
from ledgerloom.streaming.triggers import start


def stream_card_exceptions(
    warehouse: Warehouse, run: Run, card_changes: DataFrame
) -> StreamingQuery:
    """Upsert ``card_exception_counts`` by day and label from a stream of change requests.

    Duplicates are dropped and late requests count toward their creation date, with no limit on lateness.
    The state therefore grows with the number of requests, and is kept on disk by RocksDB.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits streaming state only if the micro-batch is consumed, so read it even on a replay.
        requests_df = materialize(batch_df)
        last_batch_id_df = warehouse.find("card_exception_trigger")
        if last_batch_id_df is not None and last_batch_id_df.first()[0] >= batch_id:
            return
        new_counts_df = materialize(
            count_daily_requests(requests_df, load_master_data(warehouse, run))
        )
        affected_partitions = warehouse.partitions_of(
            "card_exception_requests", new_counts_df
        )
        existing_df = warehouse.find("card_exception_requests", affected_partitions)
        grouped = (
            new_counts_df
            if existing_df is None
            else new_counts_df.unionByName(existing_df)
        ).groupBy("created_on", "label", "transaction_id")
        totals_df = grouped.agg(*to_aliased_columns(request_count="sum(request_count)"))
        changes = {
            "card_exception_requests": Replace(totals_df, affected_partitions),
            "card_exception_counts": Replace(
                summarize_daily_requests(totals_df), affected_partitions
            ),
            "card_exception_trigger": Replace(
                warehouse.spark.sql(f"SELECT {batch_id}L AS trigger")
            ),
        }
        warehouse.publish("stream_card_exceptions", changes)

    return start(
        deduplicate_stuck_requests(card_changes),
        warehouse,
        "card_exceptions",
        upsert_batch,
    )
