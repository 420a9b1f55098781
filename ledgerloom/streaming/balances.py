"""Running balances per account code and year."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.ledger_reports import account_balances
from ledgerloom.settings import Run
from ledgerloom.sources.warehouse import Merge, Warehouse
from ledgerloom.streaming.triggers import start


def stream_ledger_balances(
    warehouse: Warehouse, run: Run, ledger_lines: DataFrame
) -> StreamingQuery:
    """Upsert ``account_balances`` from a stream of ledger lines.

    No watermark is set because late-arriving lines must never be dropped; the state is one row per
    account code and year.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.publish(
            "stream_ledger_balances",
            {"account_balances": Merge(batch_df, ["can", "can_fy"])},
        )

    return start(
        account_balances(ledger_lines, run.codes),
        warehouse,
        "account_balances",
        upsert_batch,
    )
