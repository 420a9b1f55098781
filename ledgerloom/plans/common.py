"""Shared types and helpers for jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import to_column_map, lit
from ledgerloom.operators.master_data import MasterData
from ledgerloom.settings import Run
from ledgerloom.sources.inbox import Inbox, IngestResult
from ledgerloom.sources.warehouse import Append, Change, Warehouse

SUCCESS, WARNING, FAILURE = 0, 1, 2
AUDIT_COLUMNS = ("request_id", "created_by", "created_at")


@dataclass(frozen=True)
class JobResult:
    """A job's output ``report``, row ``counts`` and scheduler return code."""

    report: DataFrame
    counts: Mapping[str, float | None] = field(default_factory=dict)
    return_code: int = SUCCESS


def load_master_data(warehouse: Warehouse, run: Run) -> MasterData:
    return MasterData(
        warehouse.table("lookups"), warehouse.table("projects"), run.today, run.codes
    )


def with_audit_columns(df: DataFrame, run: Run) -> DataFrame:
    """Add audit columns with the run's request ID, user and timestamp."""
    return df.withColumns(
        to_column_map(
            request_id=f"{lit(run.request_id)}L",
            created_by=lit(run.user),
            created_at=lit(run.as_of),
        )
    )


@dataclass(frozen=True)
class Feed:
    """Tracks ingestion from an inbox in the ``<name>_files`` registry and the ``<name>_objects`` log."""

    warehouse: Warehouse
    run: Run
    inbox: Inbox
    name: str

    def waiting(self) -> DataFrame:
        """List the objects of unregistered files. A file with a ``file_error`` can be resent under the same name."""
        seen_files = self.warehouse.find(f"{self.name}_files")
        if seen_files is not None and "file_error" in seen_files.columns:
            seen_files = seen_files.selectExpr(
                "file_name", "nvl2(file_error, received_at, NULL) AS seen_until"
            )
        return self.inbox.waiting(
            self.warehouse.spark,
            seen_files,
            self.warehouse.find(f"{self.name}_objects"),
        )

    def take(self) -> IngestResult:
        return self.inbox.read(self.waiting())

    def publish(
        self, job_name: str, ingest_result: IngestResult, changes: Mapping[str, Change]
    ) -> dict[str, int]:
        """Publish the changes together with each object's ingestion outcome."""
        log_changes = {
            f"{self.name}_objects": Append(
                with_audit_columns(ingest_result.objects, self.run)
            )
        }
        return {
            **self.warehouse.publish(job_name, {**changes, **log_changes}),
            "refused_objects": ingest_result.refused,
        }


def adjust_return_code_for_rejections(
    return_code: int, ingest_result: IngestResult
) -> int:
    """Escalate the return code to at least WARNING if any object was rejected."""
    return max(return_code, WARNING if ingest_result.refused else SUCCESS)
