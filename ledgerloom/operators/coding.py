"""Resolve and summarize the accounting coding of posted lines: project, task, expenditure type and period."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerloom.functions.lines import BATCH, total
from ledgerloom.functions.sql import to_column_map, let, lit, to_aliased_columns
from ledgerloom.functions.text import is_blank
from ledgerloom.operators.derivation import with_first_period
from ledgerloom.operators.master_data import MasterData
from ledgerloom.operators.scale import measure
from ledgerloom.sources.tables import CODING_COLUMNS, PERIOD_COLUMNS

IS_CODED = (
    "("
    + " OR ".join(f"{name} IS NOT NULL" for name in (*CODING_COLUMNS, *PERIOD_COLUMNS))
    + ")"
)
IS_RESOLVED = (
    "(task_id IS NOT NULL AND expenditure_type IS NOT NULL AND period_name IS NOT NULL)"
)

_ENABLED = "coalesce(enabled_flag, 'Y') = 'Y'"


def with_coding(
    lines: DataFrame,
    master: MasterData,
    condition: str = "true",
    day: str | None = None,
) -> DataFrame:
    """Set project, task and expenditure type on lines matching ``condition``, leaving other lines unchanged.

    Uses the same rules as the task and object class checks, as of ``day``, a SQL expression evaluated
    per line that defaults to today. Ambiguous or unknown values resolve to null.
    """
    day = day or lit(master.today)
    task_struct = """struct(project_id, project_number, org_code, task.task_id, start_date, end_date,
        task.start_date AS opens, task.end_date AS closes)"""
    tasks = (
        master.projects.filter(
            f"{_ENABLED} AND template_flag = 'N' AND project_status = 'APPROVED'"
        )
        .selectExpr("*", "explode(tasks) AS task")
        .filter(f"NOT {is_blank('task.task_number')}")
        .groupBy("can", "task.task_number")
        .agg(*to_aliased_columns(task_choices=f"collect_list({task_struct})"))
    )
    expenditure_types = (
        master.lookups("EXPENDITURE_TYPE")
        .filter(_ENABLED)
        .groupBy(*to_aliased_columns(object_class="substr(lookup_code, 1, 5)"))
        .agg(
            *to_aliased_columns(
                type_choices="collect_list(struct(lookup_code, start_date, end_date))"
            )
        )
        .filter(f"NOT {is_blank('object_class')}")
    )

    def is_effective(candidate: str) -> str:
        return f"coalesce({candidate}.start_date <= {day}, true) AND coalesce({candidate}.end_date >= {day}, true)"

    def is_valid_task(task: str) -> str:
        return f"""{is_effective(task)} AND expenditure_item_date >= coalesce({task}.opens, {day})
            AND coalesce(expenditure_item_date <= {task}.closes, true)"""

    def find_unique_match(
        candidates: str, predicate: Callable[[str], str], field: str = ""
    ) -> str:
        """Return SQL for the unique match or ``field`` value, else null. A single candidate skips the slow lambdas."""
        first = f"get({candidates}, 0)"
        matches = f"filter({candidates}, c -> {predicate('c')}){field}"
        matches = f"array_distinct({matches})" if field else matches
        unique_match = let("IF(array_size(found) = 1, found[0], NULL)", found=matches)
        return f"IF({condition}, IF(array_size({candidates}) > 1, {unique_match}, IF({predicate(first)}, {first}{field}, NULL)), NULL)"

    resolved = master.attach(
        master.attach(lines, tasks, ["can", "task_number"]),
        expenditure_types,
        "object_class",
    ).withColumns(
        to_column_map(
            own_task=find_unique_match("task_choices", is_valid_task),
            own_type=find_unique_match("type_choices", is_effective, ".lookup_code"),
        )
    )
    coding_exprs = {name: f"own_task.{name}" for name in CODING_COLUMNS} | {
        "expenditure_type": "own_type"
    }
    coded = resolved.withColumns(
        to_column_map(
            **{
                name: f"IF({condition}, {expr}, {name})"
                for name, expr in coding_exprs.items()
            }
        )
    )
    return coded.drop("task_choices", "type_choices", "own_task", "own_type")


def with_load_date_coding(
    lines: DataFrame, ledger: DataFrame, master: MasterData
) -> DataFrame:
    """Set each line's coding and period as of its load date.

    The period is the first regular one, regardless of status, starting in or after the month of the
    latest accounting date among the ``ledger`` lines with the same batch and request.
    """
    run_keys = [*BATCH, "request_id"]
    load_date_column = to_column_map(loaded_on="CAST(created_at AS DATE)")
    load_dates = (
        ledger.withColumns(load_date_column)
        .groupBy(*run_keys, "loaded_on")
        .agg(*to_aliased_columns(latest="max(accounting_date)"))
    )
    load_dates = load_dates.withColumns(
        to_column_map(
            latest=f"coalesce(max(latest) OVER (PARTITION BY {', '.join(run_keys)}), loaded_on)"
        )
    )
    periods = measure(
        with_first_period(
            load_dates, master.periods.filter("regular"), "latest", "loaded_on"
        ).drop("latest")
    )
    lines_without_period = lines.drop(*PERIOD_COLUMNS).withColumns(load_date_column)
    lines_with_period = periods.attach(
        lines_without_period,
        periods.rows,
        [*run_keys, "loaded_on"],
        spread_by="line_id",
    )
    return with_coding(lines_with_period, master, day="loaded_on").drop("loaded_on")


def project_charges(ledger: DataFrame) -> DataFrame:
    """Aggregate posted lines by project, period and transaction code, using the stored coding."""
    return (
        ledger.filter("record_status = 'P'")
        .groupBy(
            "project_id",
            "project_number",
            "org_code",
            "period_name",
            "tcode",
            "task_id",
            "expenditure_type",
        )
        .agg(
            *to_aliased_columns(
                lines="count(*)", signed=total(), posting_date="max(posting_date)"
            )
        )
        .groupBy("project_id", "period_name", "tcode")
        .agg(
            *to_aliased_columns(
                project="max(struct(posting_date, project_number, org_code))",
                task_count="count(DISTINCT task_id)",
                type_count="count(DISTINCT expenditure_type)",
                line_count="sum(lines)",
                amount=total("signed"),
                last_posting_date="max(posting_date)",
            )
        )
        .selectExpr(
            "project_id",
            "project.project_number",
            "project.org_code",
            "* EXCEPT (project_id, project)",
        )
    )


def period_postings(lines: DataFrame) -> DataFrame:
    """Aggregate posted lines by period, ledger, feeder and transaction code, using the stored coding."""
    aggregates = to_aliased_columns(
        line_count="count(*)",
        amount=total(),
        unresolved_lines=f"count_if(NOT {IS_RESOLVED})",
    )
    posted = lines.filter("record_status = 'P'")
    return posted.groupBy("period_name", "ledger_code", "batch_number", "tcode").agg(
        *aggregates
    )
