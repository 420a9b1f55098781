"""Row-level validation of lines against master data. Each line is validated independently.

Every check keeps all rows and adds an ``*_error`` column, which is null if the line passes. A
blank field is reported once, as missing, and skips its own validity check.
"""

from pyspark.sql import DataFrame

from ledgerloom.functions.accounts import replace_fund_year
from ledgerloom.functions.fiscal import fiscal_year_end
from ledgerloom.functions.sql import to_column_map, first_label, lit, to_aliased_columns
from ledgerloom.functions.text import is_blank
from ledgerloom.operators.derivation import with_spending_year
from ledgerloom.operators.master_data import MasterData, with_tcode_setup

# The error for each required field when it is blank, in reporting order.
MISSING = {
    "expenditure_item_date": first_label(("TXN035", "expenditure_item_date IS NULL")),
    "document_number": first_label(("TXN001", is_blank("document_number"))),
    "can_fy": first_label(("TXN002", "can_fy IS NULL")),
    "object_class": first_label(("TXN006", is_blank("object_class"))),
    "can": first_label(("TXN008", is_blank("can"))),
    "task_number": first_label(("TXN033", is_blank("task_number"))),
    "tcode": first_label(("TXN010", is_blank("tcode"))),
    "reverse_code": first_label(("TXN012", is_blank("reverse_code"))),
}


def _listed(*errors: str) -> str:
    """Build a SQL expression that joins the non-null errors with commas, or is null if there are none."""
    return f"nullif(concat_ws(',', {', '.join(errors)}), '')"


def _first_label_unless_blank(
    column: str, *cases: tuple[str | None, str], otherwise: str | None = None
) -> str:
    return first_label((None, is_blank(column)), *cases, otherwise=otherwise)


def check_required_fields(lines: DataFrame) -> DataFrame:
    """Add ``missing``, the comma-separated error codes for blank required fields."""
    return lines.withColumns(to_column_map(missing=_listed(*MISSING.values())))


def check_codes(lines: DataFrame, master: MasterData) -> DataFrame:
    """Check that the transaction code has exactly one active setup and the reverse code is 1 or 2."""
    return with_tcode_setup(lines, master).withColumns(
        to_column_map(
            tcode_error=_first_label_unless_blank(
                "tcode", ("TXN011", "NOT tcode_found")
            ),
            reverse_error=_first_label_unless_blank(
                "reverse_code", ("TXN013", "reverse_code NOT IN ('1', '2')")
            ),
        )
    )


def check_object_class(lines: DataFrame, master: MasterData) -> DataFrame:
    """Check that the object class is the prefix of exactly one active ``expenditure_type``."""
    expenditure_types = (
        master.lookups("EXPENDITURE_TYPE", active=True)
        .groupBy(*to_aliased_columns(object_class="substr(lookup_code, 1, 5)"))
        .agg(
            *to_aliased_columns(
                type_count="count(DISTINCT lookup_code)",
                expenditure_type="min(lookup_code)",
            )
        )
    )
    return master.attach(
        lines.drop("expenditure_type"), expenditure_types, "object_class"
    ).withColumns(
        to_column_map(
            class_error=_first_label_unless_blank(
                "object_class", (None, "type_count = 1"), otherwise="TXN007"
            ),
            expenditure_type="IF(type_count = 1, expenditure_type, NULL)",
            type_count="coalesce(type_count, 0)",
        )
    )


def check_project(lines: DataFrame, master: MasterData) -> DataFrame:
    """Check that the account code matches exactly one chargeable project, and add its ``project_id``."""
    projects = master.chargeable_projects.groupBy("can").agg(
        *to_aliased_columns(
            project_count="count(*)",
            project_id="IF(count(*) = 1, min(project_id), NULL)",
        )
    )
    return master.attach(lines.drop("project_id"), projects, "can").withColumns(
        to_column_map(
            project_error=_first_label_unless_blank(
                "can", ("TXN009", "project_id IS NULL")
            ),
            project_count="coalesce(project_count, 0)",
        )
    )


def check_task(lines: DataFrame, master: MasterData) -> DataFrame:
    """Check that exactly one task with the line's task number covers the expenditure date.

    Only the account code's chargeable projects are searched, and the match is added as the struct
    ``task``. TXN037 means the task number has a unique match but the date is out of range.
    """
    candidate_expr = f"""struct(project_id, project_number, org_code, task.task_id,
        coalesce(task.start_date, {lit(master.today)}) AS opens, task.end_date AS closes)"""
    tasks = (
        master.chargeable_projects.selectExpr("*", "explode(tasks) AS task")
        .groupBy("can", "task.task_number")
        .agg(*to_aliased_columns(candidates=f"collect_list({candidate_expr})"))
    )
    in_date_range = "expenditure_item_date >= t.opens AND (t.closes IS NULL OR expenditure_item_date <= t.closes)"
    return (
        master.attach(lines, tasks, ["can", "task_number"])
        .withColumns(
            to_column_map(covering=f"filter(candidates, t -> {in_date_range})")
        )
        .withColumns(
            to_column_map(
                task="IF(array_size(covering) = 1, get(covering, 0), NULL)",
                task_error=_first_label_unless_blank(
                    "task_number",
                    (None, "array_size(covering) = 1"),
                    ("TXN037", "array_size(candidates) = 1"),
                    otherwise="TXN034",
                ),
            )
        )
        .drop("candidates", "covering")
    )


def check_fund_year(lines: DataFrame, master: MasterData) -> DataFrame:
    """Check that the fund is valid through the current fiscal year end and the charged year is not in the future."""
    current_period = master.periods.filter(
        f"regular AND status IN ('O', 'F', 'C') AND {lit(master.today)} BETWEEN start_date AND end_date"
    ).selectExpr("min_by(struct(period_year), lookup_id)")
    fund_prefix = "substr(project_account, 1, 13)"
    keyed_lines = master.attach(lines, master.accounts, "can").withColumns(
        {
            "this_period": current_period.scalar(),
            **to_column_map(
                fund_key=f"IF(substr(project_account, 11, 1) IN ('0', '1'), {replace_fund_year(fund_prefix, 'can_fy')}, {fund_prefix})"
            ),
        }
    )
    funds = master.first_lookup(
        "FUND", "fund_key", code="substr(lookup_code, 1, 13)", cancelled_on="end_date"
    )
    error_expr = first_label(
        (None, "can_fy IS NULL"),
        ("TXN005", "this_period IS NULL"),
        ("TXN003", f"cancelled_on < {lit(fiscal_year_end(master.today))}"),
        ("TXN004", "can_fy > this_period.period_year"),
    )
    checked_lines = master.attach(keyed_lines, funds, "fund_key").withColumns(
        to_column_map(year_error=error_expr)
    )
    return checked_lines.drop("project_account", "this_period")


def check_fund_exists(lines: DataFrame, master: MasterData) -> DataFrame:
    """Check that at least one project with the account code has a fund for the task number's year prefix."""

    def fund_segment_exprs(column: str, kind_alias: str) -> list[str]:
        return [
            f"substr({column}, 1, 6) AS stem",
            f"substr({column}, 12, 2) AS suffix",
            f"substr({column}, 11, 1) AS {kind_alias}",
        ]

    funds = (
        master.lookups("FUND")
        .filter("length(lookup_code) >= 13")
        .selectExpr("lookup_code", *fund_segment_exprs("lookup_code", "kind"))
    )
    projects = master.projects.selectExpr(
        "can", *fund_segment_exprs("account_string", "wanted_kind")
    )
    fund_counts = (
        master.attach(projects, funds, ["stem", "suffix"], "inner")
        .filter(f"kind = wanted_kind OR stem = {lit(master.codes.pooled_fund_prefix)}")
        .groupBy("can", *to_aliased_columns(task_year="substr(lookup_code, 7, 4)"))
        .agg(*to_aliased_columns(fund_count="count(DISTINCT lookup_code)"))
    )
    return (
        master.attach(
            lines.withColumns(to_column_map(task_year="substr(task_number, 1, 4)")),
            fund_counts,
            ["can", "task_year"],
        )
        .withColumns(
            to_column_map(
                fund_error=_first_label_unless_blank(
                    "can", ("TXN038", "fund_count IS NULL")
                ),
                fund_count="coalesce(fund_count, 0)",
            )
        )
        .drop("task_year")
    )


def validate_lines(lines: DataFrame, master: MasterData) -> DataFrame:
    """Run every check and add ``line_errors``, the comma-separated error codes for each line.

    Columns added by the checks, such as the transaction code's setup, are kept in the output.
    """
    for check in (
        with_spending_year,
        check_fund_year,
        check_object_class,
        check_project,
        check_fund_exists,
        check_codes,
        check_task,
    ):
        lines = check(lines, master)
    errors_expr = _listed(
        MISSING["expenditure_item_date"],
        first_label(
            ("NO_PERIOD", "expenditure_item_date IS NOT NULL AND NOT in_regular_period")
        ),
        MISSING["document_number"],
        MISSING["can_fy"],
        "year_error",
        MISSING["object_class"],
        "class_error",
        MISSING["can"],
        "project_error",
        "fund_error",
        MISSING["task_number"],
        "task_error",
        MISSING["tcode"],
        "tcode_error",
        MISSING["reverse_code"],
        "reverse_error",
    )
    return lines.withColumns(to_column_map(line_errors=errors_expr))
