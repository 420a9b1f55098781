"""Queries on grants, awards and item prices."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import awards, grants
from ledgerloom.plans import prices
from ledgerloom.plans.common import AUDIT_COLUMNS
from ledgerloom.queries.snapshot import RUN, Snapshot, create_temp_warehouse


def resolve_short_years(spark: SparkSession, folder: str) -> DataFrame:
    """Expand the one-digit fiscal year of each legacy grant row to four digits."""
    legacy_df = grants.resolve_short_years(
        Snapshot(spark, folder).table("grant_transactions")
    )
    return legacy_df.select("origin", "record_id", "fy", "parm_date", "fiscal_year")


def reconcile_grants(spark: SparkSession, folder: str) -> DataFrame:
    """Union posted, failed and legacy grant transactions into one reconciliation ledger."""
    snapshot = Snapshot(spark, folder)
    return grants.reconcile_grants(
        snapshot.table("grant_transactions"),
        snapshot.table("journals"),
        snapshot.master,
    )


def summarize_grants(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the grant reconciliation ledger by fiscal year, organization and document type."""
    return grants.summarize_grants(reconcile_grants(spark, folder))


def match_awards_to_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each award version's purchase order number and left join the matching orders."""
    snapshot = Snapshot(spark, folder)
    matched_df = awards.match_awards_to_orders(
        snapshot.table("award_versions"), snapshot.table("purchase_orders")
    )
    return matched_df.select("dockey", "verkey", "po_key", "po_header_id")


def list_vendor_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return awards with a pending vendor change, including the old and new vendor, officer, buyer and owner."""
    snapshot = Snapshot(spark, folder)
    return awards.list_vendor_changes(
        snapshot.table("award_versions"),
        snapshot.table("purchase_orders"),
        snapshot.master,
    )


def snapshot_item_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the refreshed snapshot of sellable items and their prices."""
    return prices.snapshot_item_prices(
        create_temp_warehouse(spark, folder), RUN
    ).report.drop(*AUDIT_COLUMNS)
