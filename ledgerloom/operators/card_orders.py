"""Resolve card transactions blocked by a missing or unapproved purchase order.

An amended requisition appends a suffix to the original number, so the correct order for such a
transaction is the latest one whose requisition number has the transaction's as a prefix. A null or
empty requisition number never matches.
"""

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import to_column_map, lit, to_aliased_columns
from ledgerloom.functions.text import matches_any
from ledgerloom.operators.cards import IS_STUCK, UNMATCHED_VALUES, get_program_cards
from ledgerloom.operators.corrections import set_columns_where
from ledgerloom.operators.master_data import MasterData
from ledgerloom.operators.scale import MeasuredFrame, null_safe_join, with_prefixes

# Purchasing system error messages for missing and unapproved orders.
NOT_CREATED_PATTERNS = ("%Purchase order not yet created%", "%PO%is not yet created%")
NOT_APPROVED_PATTERNS = ("%PO%is not yet approved%",)

IS_AWAITING_APPROVAL = matches_any("error_message", NOT_APPROVED_PATTERNS)


def find_replacement_orders(
    changes: DataFrame, transactions: DataFrame, orders: DataFrame, master: MasterData
) -> DataFrame:
    """Find the latest card order by requisition prefix for each stuck transaction on the program's cards.

    The transaction is flagged ``unmatch`` unless that order is approved and has a different requisition number.
    """
    stuck_transactions = (
        changes.filter(
            matches_any("error_message", NOT_CREATED_PATTERNS + NOT_APPROVED_PATTERNS)
        )
        .groupBy("transaction_id")
        .agg(
            *to_aliased_columns(
                stuck=f"bool_or({IS_STUCK})",
                awaiting_approval=f"bool_or({IS_AWAITING_APPROVAL})",
            )
        )
        .filter("stuck")
    )
    all_cards = master.lookups("CARD").selectExpr("lookup_code AS account_num")
    card_orders = master.attach(orders, all_cards, "account_num", "left_semi")
    # A requisition with a null creation date sorts as the latest.
    recency_key = "struct(req_created IS NULL, req_created, po_header_id, req_num, po_number, po_status)"
    latest_orders = (
        with_prefixes(card_orders, "req_num", transactions.filter("req_num <> ''"))
        .groupBy("prefix")
        .agg(*to_aliased_columns(winner=f"max({recency_key})"))
        .withColumnRenamed("prefix", "req_num")
    )
    program_transactions = master.attach(
        transactions, get_program_cards(master), "account_num", "left_semi"
    )
    affected_transactions = program_transactions.join(
        stuck_transactions, "transaction_id"
    )
    return null_safe_join(
        affected_transactions, latest_orders, ["req_num"], "left"
    ).selectExpr(
        "transaction_id",
        "req_num",
        "po_num",
        "awaiting_approval",
        "winner.req_num AS new_req_num",
        "winner.po_number AS new_po_num",
        "winner.po_status",
        "NOT coalesce(winner.po_status = 'APPROVED' AND winner.req_num <> req_num, false) AS unmatch",
    )


def relink_orders(
    transactions: DataFrame, replacements: MeasuredFrame, program: str
) -> DataFrame:
    """Apply the new orders from the ``replacements`` flagged ``awaiting_approval`` and return all transactions.

    Each applies to the program's unpaid transactions with the same order and requisition prefix.
    ``relinked_by`` holds the source transaction id; conflicts resolve to the lowest id.
    """
    sources = replacements.rows.filter(
        "awaiting_approval AND po_num IS NOT NULL AND req_num <> ''"
    )
    order_updates = sources.groupBy(
        "po_num", *to_aliased_columns(prefix="req_num")
    ).agg(
        *to_aliased_columns(
            offer="min(struct(transaction_id, new_req_num, new_po_num))"
        )
    )
    targets = transactions.filter(
        f"program_code = {lit(program)} AND paid_status = 'N' AND po_num IS NOT NULL"
    )
    target_prefixes = with_prefixes(targets, "req_num", sources)
    transaction_updates = (
        replacements.attach(
            target_prefixes,
            order_updates,
            ["po_num", "prefix"],
            spread_by="transaction_id",
        )
        .groupBy("transaction_id")
        .agg(*to_aliased_columns(offer="min(offer)"))
    )
    relinked_columns = to_column_map(
        relinked_by="offer.transaction_id",
        req_num="nvl2(offer, offer.new_req_num, req_num)",
        po_num="nvl2(offer, offer.new_po_num, po_num)",
    )
    return (
        transactions.join(transaction_updates, "transaction_id", "left")
        .withColumns(relinked_columns)
        .drop("offer")
    )


def unmatch_transactions(
    transactions: DataFrame, replacements: MeasuredFrame
) -> DataFrame:
    """Unmatch the transactions with no usable order in ``replacements`` and return all transactions.

    Each flagged transaction and any others on its requisition are reset if unpaid. ``unmatched_by``
    holds the flagged transaction's id; conflicts resolve to the lowest id. All reset transactions
    are marked ``unreconciled``, as are flagged transactions that are already paid.
    """
    to_unmatch = replacements.rows.filter("unmatch")
    sources_by_id = to_unmatch.selectExpr(
        "transaction_id", "transaction_id AS by_itself"
    )
    sources_by_requisition = (
        to_unmatch.selectExpr(
            "transaction_id", "coalesce(new_req_num, req_num) AS req_num"
        )
        .filter("req_num <> ''")
        .groupBy("req_num")
        .agg(*to_aliased_columns(by_requisition="min(transaction_id)"))
    )
    joined = transactions.join(
        replacements.for_join(sources_by_id), "transaction_id", "left"
    )
    flagged = replacements.attach(
        joined, sources_by_requisition, ["req_num"], "left", spread_by="transaction_id"
    ).selectExpr(
        "* EXCEPT (by_itself, by_requisition, recon_lines)",
        "IF(paid_status = 'N', least(by_itself, by_requisition), NULL) AS unmatched_by",
        "coalesce(unmatched_by, by_itself) IS NOT NULL AS unreconciled",
        "IF(unreconciled, slice(recon_lines, 1, 0), recon_lines) AS recon_lines",
    )
    return set_columns_where(flagged, UNMATCHED_VALUES, "unmatched_by IS NOT NULL")


def resolve_change_requests(
    changes: DataFrame, replacements: MeasuredFrame
) -> DataFrame:
    """Drop the change requests of unmatched transactions; for the other ``replacements``, update status I to P."""
    is_resolved = "unmatch IS NOT NULL AND record_status = 'I'"
    unmatch_flags = replacements.rows.select("transaction_id", "unmatch")
    return (
        replacements.attach(
            changes,
            unmatch_flags,
            ["transaction_id"],
            "left",
            spread_by="creation_date, error_message",
        )
        .filter("NOT unmatch <=> true")
        .withColumns(
            to_column_map(
                record_status=f"IF({is_resolved}, 'P', record_status)",
                error_code=f"IF({is_resolved}, NULL, error_code)",
                error_message=f"IF({is_resolved}, NULL, error_message)",
            )
        )
        .drop("unmatch")
    )
