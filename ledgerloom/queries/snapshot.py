"""Access to a snapshot folder of tables and its as-of date."""

from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.lines import ERROR_TEXT
from ledgerloom.operators.history import History
from ledgerloom.operators.master_data import MasterData
from ledgerloom.settings import Run
from ledgerloom.sources.folders import HadoopFolder
from ledgerloom.sources.scratch import create_scratch_folder
from ledgerloom.sources.tables import (
    SCHEMAS,
    get_feed_records,
    read_table,
    with_doc_key,
)
from ledgerloom.sources.warehouse import Warehouse

RUN = Run(as_of=datetime(2025, 3, 14))
STATEMENT_PERIOD = "2025-02"
FISCAL_YEAR_START = date(2024, 10, 1)
BUCKET_BYTES, MOST_BUCKETS = 256 << 20, 4096

# Reports show a line's error codes as a single string.
ERROR_CODES_EXPR = f"{ERROR_TEXT} AS error_codes"


class Snapshot:
    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def table(self, name: str) -> DataFrame:
        return read_table(self._spark, self._folder, name)

    def records(self, feed: str) -> DataFrame:
        return get_feed_records(self.table("inbound_records"), feed)

    @cached_property
    def master(self) -> MasterData:
        return MasterData(
            self.table("lookups"), self.table("projects"), RUN.today, RUN.codes
        )

    @cached_property
    def ledger(self) -> DataFrame:
        return with_doc_key(self.table("ledger_lines"))

    @cached_property
    def history(self) -> History:
        return History.of(self.ledger)

    @cached_property
    def interface(self) -> DataFrame:
        return self.ledger.filter("tier = 'INTERFACE'")

    @cached_property
    def new_lines(self) -> DataFrame:
        return self.ledger.filter("tier = 'INTERFACE' AND record_status = 'N'")


def create_temp_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Create a warehouse that is seeded with the folder's tables and deleted when the application exits.

    It is not expected to grow much, so the bucket count is based on the current size of its largest table.
    """
    max_table_bytes = max(
        map(
            HadoopFolder(spark, folder).total_size,
            (f"{name}.parquet" for name in SCHEMAS),
        )
    )
    return Warehouse(
        spark,
        create_scratch_folder(spark),
        folder,
        min(max_table_bytes // BUCKET_BYTES + 1, MOST_BUCKETS),
    )


def get_stored_responses(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Return funds check responses for the given requests, using the ``funds_verdict`` stored on each line."""
    responses_df = warehouse.interface().select("line_id", "funds_verdict")
    return requests.select("line_id", "request_digest").join(responses_df, "line_id")
