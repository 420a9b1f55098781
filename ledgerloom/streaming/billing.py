"""Streaming job that posts billing files as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.plans.billing import process_records
from ledgerloom.plans.common import Feed
from ledgerloom.settings import Run
from ledgerloom.sources.inbox import Inbox
from ledgerloom.sources.warehouse import Change, Warehouse
from ledgerloom.streaming.triggers import BYTES_PER_TRIGGER, start_file_stream


def process_arriving_files(
    warehouse: Warehouse,
    run: Run,
    inbox: Inbox,
    ledger_code: int = 1,
    files_per_trigger: int | None = None,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> StreamingQuery:
    """Post each billing file exactly once, in arrival order, against the postings of all earlier files.

    Earlier micro-batches are already archived, and the files within a micro-batch are processed
    sequentially, so two files can never spend the same balance.
    """

    def build_changes(records_df: DataFrame) -> dict[str, Change]:
        return process_records(
            warehouse, run, records_df, ledger_code, in_sequence=True
        ).changes

    feed = Feed(warehouse, run, inbox, "billing")
    return start_file_stream(
        feed,
        "process_arriving_files",
        build_changes,
        files_per_trigger,
        bytes_per_trigger,
    )
