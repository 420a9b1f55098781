"""Accounting events: one per document for each run that submits any of its lines.

An event ID is derived from the document, the lines assigned to the event and the submitted subset of
those lines. Reruns are therefore idempotent, while a later run for the remaining lines creates a new
event. Events that posted at least one line are retained permanently; the others are replaced.
"""

from pyspark.sql import DataFrame

from ledgerloom.functions.lines import MONEY_TOTAL_TYPE, total
from ledgerloom.functions.sql import to_column_map, first_label, lit, to_aliased_columns
from ledgerloom.operators.documents import EVENT_KEY
from ledgerloom.operators.master_data import MasterData


def accounting_events(lines: DataFrame, master: MasterData) -> DataFrame:
    """Aggregate lines to one row per assigned event, dated from its submitted lines, with a ``posted_lines`` count."""
    event_types = master.sole(
        master.lookups("BATCH").filter(
            f"attribute2 = {lit(master.codes.event_category)}"
        ),
        "batch_number",
        event_type="attribute3",
    )
    agg_exprs = {
        "valid_lines": "count_if(submitted)",
        "valid_amount": total(where="submitted"),
        "stamped_lines": "count(*)",
        "posted_lines": "count_if(record_status = 'P')",
        "period_name": "max(IF(submitted, period_name, NULL))",
    }
    agg_cols = to_aliased_columns(
        event_date="max(IF(submitted, posting_date, NULL))", **agg_exprs
    )
    # This is a sort-based aggregation. Leading with event_id is fastest because file names tend to share a prefix.
    events = lines.filter("has_event").groupBy("event_id", *EVENT_KEY).agg(*agg_cols)
    return master.attach(events, event_types, "batch_number").select(
        *EVENT_KEY, "event_id", "event_date", "event_type", *agg_exprs
    )


def find_superseded_events(
    stored_events: DataFrame, new_events: DataFrame
) -> DataFrame:
    """Return stored events that share a key with a new event and either have the same ID or posted no lines."""
    successors = new_events.selectExpr(*EVENT_KEY, "event_id AS successor")
    return (
        stored_events.join(successors, EVENT_KEY)
        .filter("posted_lines = 0 OR event_id = successor")
        .drop("successor")
    )


def reconcile_events(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Reconcile each event with the posted lines that currently have its ID, excluding generated reversals.

    ``state`` is FAILED if there are no such lines, PARTS if they differ from what was submitted or
    another event for the same document also has posted lines, and WHOLE otherwise.
    """
    posted_lines = ledger.filter(
        "record_status = 'P' AND event_id IS NOT NULL AND trigger_line_id IS NULL"
    )
    posted_totals = posted_lines.groupBy("event_id").agg(
        *to_aliased_columns(lines="count(*)", amount=total())
    )
    posted_event_count = (
        f"count_if(posted_lines > 0) OVER (PARTITION BY {', '.join(EVENT_KEY)})"
    )
    state = first_label(
        ("FAILED", "posted_lines = 0"),
        (
            "PARTS",
            f"posted_lines <> event_lines OR difference <> 0 OR {posted_event_count} > 1",
        ),
        otherwise="WHOLE",
    )
    comparison_cols = to_aliased_columns(
        event_lines="valid_lines",
        event_amount="valid_amount",
        posted_lines="coalesce(lines, 0)",
        posted_amount=f"CAST(coalesce(amount, 0) AS {MONEY_TOTAL_TYPE})",
        difference=f"CAST(valid_amount - coalesce(amount, 0) AS {MONEY_TOTAL_TYPE})",
    )
    joined = events.join(posted_totals, "event_id", "left")
    return joined.select(
        *EVENT_KEY, "request_id", "raised_by", "event_id", *comparison_cols
    ).withColumns(to_column_map(state=state))


def roll_up_events(reconciled_events: DataFrame) -> DataFrame:
    """Return totals per document and ledger, counting all ``events`` and those with posted lines (``parts``)."""
    return reconciled_events.groupBy(*EVENT_KEY).agg(
        *to_aliased_columns(
            events="count(*)",
            parts="count_if(posted_lines > 0)",
            event_amount=total("event_amount", "posted_lines > 0"),
            posted_lines="sum(posted_lines)",
            posted_amount=total("posted_amount"),
            difference=total("difference", "posted_lines > 0"),
            failed_amount=total("event_amount", "posted_lines = 0"),
        )
    )
