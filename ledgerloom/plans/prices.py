"""Job that refreshes the item price snapshot used for reporting."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from ledgerloom.operators.prices import get_item_prices
from ledgerloom.plans.common import (
    FAILURE,
    SUCCESS,
    WARNING,
    JobResult,
    with_audit_columns,
)
from ledgerloom.settings import Run
from ledgerloom.sources.tables import create_empty_table
from ledgerloom.sources.warehouse import Replace, Warehouse

SNAPSHOT = "item_prices"

log = logging.getLogger(__name__)


def snapshot_item_prices(warehouse: Warehouse, run: Run) -> JobResult:
    """Overwrite the price snapshot unless the new one is empty, since stale prices are more useful than none.

    The existing snapshot is retained on an empty result (``WARNING``) or a Spark error (``FAILURE``).
    The report is the current snapshot after the job.
    """
    old_snapshot = warehouse.find(SNAPSHOT)
    rows_removed = 0
    rows_written = 0
    return_code = WARNING
    try:
        new_snapshot = with_audit_columns(
            get_item_prices(warehouse.table("stock_items"), run.codes.price_org), run
        )
        if not new_snapshot.isEmpty():
            old_row_count = 0 if old_snapshot is None else old_snapshot.count()
            rows_written = warehouse.publish(
                "snapshot_item_prices", {SNAPSHOT: Replace(new_snapshot)}
            )[SNAPSHOT]
            rows_removed, return_code = old_row_count, SUCCESS
    except (PySparkException, Py4JJavaError):
        log.exception("The price snapshot could not be rebuilt; the old one stays.")
        return_code = FAILURE
    snapshot = warehouse.find(SNAPSHOT)
    if snapshot is None:
        snapshot = with_audit_columns(
            get_item_prices(
                create_empty_table(warehouse.spark, "stock_items"), run.codes.price_org
            ),
            run,
        )
    return JobResult(
        snapshot,
        {"rows_removed": rows_removed, "rows_written": rows_written},
        return_code,
    )
