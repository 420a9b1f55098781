"""Tests that project coding is persisted on posted lines."""

from datetime import date, datetime

import pytest

from ledgerloom.plans import projects, reports
from ledgerloom.queries.snapshot import RUN
from tests.support.tables import (
    CAN,
    CLASS_B,
    OTHER_CAN,
    make_billing_file,
    make_detail,
    make_inbound_records,
    make_line,
    posted,
    make_project,
    collect_sorted,
)

TODAY = RUN.today
LAST_YEAR = {
    "created_at": datetime(2024, 9, 20, 6),
    "accounting_date": date(2024, 9, 2),
}
PROJECTS_WITH_ONE_EXPIRED = [
    make_project(CAN),
    make_project(OTHER_CAN, end_date=date(2024, 12, 31), org_code=8),
]


def test_charges_are_aggregated_from_persisted_line_coding(warehouse_of, stop_once):
    warehouse = warehouse_of(
        projects=PROJECTS_WITH_ONE_EXPIRED,
        ledger_lines=[
            posted(
                "241",
                25,
                can=OTHER_CAN,
                schedule_number="S1",
                document_number="DEP",
                **LAST_YEAR,
            ),
            posted("050", 3, task_number="none", **LAST_YEAR),
            make_line("050", 100),
            make_line("050", 40, object_class=CLASS_B, can_fy=2024),
            make_line("050", 9, can=OTHER_CAN, document_number="ENDED"),
            make_line(
                "220",
                25,
                document_number="CLR",
                schedule_number="S1",
                suspense_code="C",
            ),
        ],
        inbound_records=make_inbound_records(
            {
                "more.txt": make_billing_file(
                    make_detail("050", 7, document_number="NEW")
                )
            }
        ),
    )
    stop_once(after_publishing=True)
    with pytest.raises(OSError, match="stopped"):
        projects.post_project_charges(warehouse, RUN)
    warehouse = type(warehouse)(warehouse.spark, warehouse.root)
    expected = [
        (None, None, None, "2024-09", "050", 0, 1, 1, 3, date(2024, 9, 20)),
        (1, f"P-{CAN}", 7, "2025-03", "050", 2, 2, 3, 147, TODAY),
        (1, f"P-{CAN}", 7, "2025-03", "220", 1, 1, 1, 25, TODAY),
        (2, f"P-{OTHER_CAN}", 8, "2024-09", "241", 1, 1, 1, 25, date(2024, 9, 20)),
        (2, f"P-{OTHER_CAN}", 8, "2025-03", "241", 1, 1, 1, -25, TODAY),
    ]
    assert (
        collect_sorted(projects.post_project_charges(warehouse, RUN).report) == expected
    )

    backfill_result = projects.backfill_posted_coding(warehouse, RUN)
    assert (backfill_result.counts, backfill_result.return_code) == (
        {"interface_lines": 0, "archive_lines": 0, "unresolved_lines": 1},
        1,
    )
    reports.publish_reports(warehouse, RUN, ["project_charges"])
    assert collect_sorted(warehouse.table("project_charges")) == expected
    line_ids = collect_sorted(warehouse.ledger(), "line_id")
    assert len(line_ids) == len(set(line_ids)) == 8
