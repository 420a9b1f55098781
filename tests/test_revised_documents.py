"""A suspense reversal that changes a later file's validation result reprocesses only the affected document."""

from ledgerloom.functions.lines import ERROR_TEXT
from ledgerloom.plans import billing
from ledgerloom.queries.snapshot import RUN
from tests.support.plans import recorded_frames
from tests.support.tables import (
    make_billing_file,
    make_detail,
    make_inbound_records,
    posted,
    collect_sorted,
)


def test_revalidates_only_documents_affected_by_reversal(warehouse_of):
    clearing = make_detail(
        "220", 25, document_number="CLR", schedule_number="S1", suspense_code="C"
    )
    reversal = make_detail("241", 20, document_number="CLR", reverse_code="2")
    files = {
        "a.txt": make_billing_file(clearing, *[make_detail("050", 7)] * 5),
        "b.txt": make_billing_file(reversal),
    }
    warehouse = warehouse_of(
        ledger_lines=[posted("241", 30, document_number="CLR", schedule_number="S1")],
        inbound_records=make_inbound_records(files),
    )
    with recorded_frames() as frames:
        result = billing.process_records(
            warehouse, RUN, warehouse.table("billing_staging"), 1, in_sequence=True
        )
    line_results = collect_sorted(result.lines, "tcode", "record_status", ERROR_TEXT)
    assert line_results == [
        *[("050", "P", None)] * 5,
        ("220", "P", None),
        ("241", "E", "TXN036"),
    ]
    assert collect_sorted(result.reversals, "tcode", "amount") == [("241", 25)]
    tcodes_per_pass = [
        collect_sorted(df, "tcode") for df in frames if "gained" in df.columns
    ]
    assert (
        sum("050" in tcodes for tcodes in tcodes_per_pass) == 1
        and ["220", "241"] in tcodes_per_pass
    )
