"""Error reporting: render messages, resolve error policies and rank error causes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ledgerloom.functions.lines import BATCH, ERROR_CODES, SIGNED_AMOUNT, total
from ledgerloom.functions.sql import to_column_map, first_label, lit, to_aliased_columns
from ledgerloom.operators.master_data import MasterData
from ledgerloom.operators.scale import null_safe_join

SIBLING_ERROR = "TXN018"


def _render_template(template: str, placeholders: Mapping[str, str]) -> str:
    """Replace each ``&PLACEHOLDER`` in order with its column's value, treating null as an empty string."""
    for placeholder, column in placeholders.items():
        template = f"replace({template}, '&{placeholder}', coalesce({column}, ''))"
    return template


def with_file_message(files: DataFrame, master: MasterData) -> DataFrame:
    """Add the ``file_message`` for each file's ``error_code``."""
    templates = master.first_lookup("MESSAGE", "error_code", file_message="description")
    message = _render_template(
        "file_message", {"FILE_NAME": "file_name", "BATCH_NUMBER": "header_batch"}
    )
    return master.attach(files, templates, "error_code").withColumns(
        to_column_map(file_message=message)
    )


def render_error_report(lines: DataFrame, master: MasterData) -> DataFrame:
    """Render one readable ``message`` per failed line, falling back to the raw code if it has no template."""
    templates = master.first_lookup(
        "MESSAGE", "code", entry="struct(description AS template, attribute1 AS level)"
    )
    message = _render_template(
        "catalogue[code].template",
        {
            "FILE_NAME": "file_name",
            "BATCH_NUMBER": "batch_number",
            "DOCUMENT": "doc_key",
        },
    )
    error_level = first_label(
        *(
            (level, f"exists(error_codes, code -> catalogue[code].level = '{level}')")
            for level in ("File", "Line")
        )
    )
    return (
        lines.filter("record_status = 'E' AND array_size(error_codes) > 0")
        .withColumn(
            "catalogue",
            templates.selectExpr(
                "map_from_entries(collect_list(struct(code, entry)))"
            ).scalar(),
        )
        .selectExpr(
            "line_id",
            "file_name",
            "doc_key",
            "array_size(error_codes) AS error_count",
            f"{error_level} AS error_level",
            f"array_join(transform(error_codes, code -> coalesce({message}, code)), '; ') AS message",
        )
    )


def resolve_error_policy(
    lines: DataFrame, master: MasterData, *extra_cols: str
) -> DataFrame:
    """Flag whether policy would reject each failed line's file, or hold or reject its document.

    For each error, the order of precedence is the role and feeder policy, the feeder-only policy, then
    the default. The flags are advisory and do not change any status. ``extra_cols`` are passed through.
    """
    policies = master.lookups("POLICY").filter("enabled_flag = 'Y'")
    flags = "struct(attribute3 <=> 'Y' AS file, attribute4 <=> 'Y' AS hold, attribute5 <=> 'Y' AS reject)"
    feeder_policies = (
        policies.filter(
            f"attribute1 IS NULL OR attribute1 = {lit(master.codes.policy_role)}"
        )
        .groupBy(*to_aliased_columns(code="lookup_code", batch_number="attribute2"))
        .agg(
            *to_aliased_columns(
                specific=f"min_by({flags}, struct(attribute1 IS NULL, lookup_id))"
            )
        )
    )
    default_policies = (
        policies.filter(
            f"attribute1 IS NULL AND attribute2 = {lit(master.codes.default_policy_feeder)}"
        )
        .groupBy(*to_aliased_columns(code="lookup_code"))
        .agg(*to_aliased_columns(fallback=f"min_by({flags}, lookup_id)"))
    )
    document_key = ["doc_key", *BATCH, "can_fy"]
    failed_lines = lines.filter("record_status = 'E'")
    errors = master.attach(
        failed_lines.selectExpr(*document_key, "explode(error_codes) AS code"),
        feeder_policies,
        ["code", "batch_number"],
    )
    resolved_policies = master.attach(errors, default_policies, "code").selectExpr(
        *document_key, "coalesce(specific, fallback) AS policy"
    )
    document_flags = (
        resolved_policies.filter("policy.hold OR policy.reject")
        .groupBy(*document_key)
        .agg(
            *to_aliased_columns(
                hold="bool_or(policy.hold)", reject="bool_or(policy.reject)"
            )
        )
    )
    file_flags = (
        resolved_policies.filter("policy.file")
        .groupBy(*BATCH)
        .agg(*to_aliased_columns(file="count(*) > 0"))
    )
    return null_safe_join(
        null_safe_join(failed_lines, document_flags, document_key, "left"),
        file_flags,
        BATCH,
        "left",
    ).selectExpr(
        "line_id",
        *extra_cols,
        "file <=> true AS reject_file",
        "hold <=> true AS hold_document",
        "reject <=> true AS reject_document",
    )


def summarize_feeder_errors(lines: DataFrame) -> DataFrame:
    """Rank the causes of failed and rejected lines per feeder and load month."""
    root_causes = f"IF(record_status IN ('E', 'R'), array_except({ERROR_CODES}, array({lit(SIBLING_ERROR)})), array())"
    month_window = "PARTITION BY batch_number, load_month"
    return (
        # Also count each line under a null code to get the monthly line total in the same pass.
        lines.selectExpr(
            "batch_number",
            "trunc(CAST(created_at AS DATE), 'month') AS load_month",
            f"{SIGNED_AMOUNT} AS signed_amount",
            f"explode(array_append({root_causes}, CAST(NULL AS STRING))) AS error_code",
        )
        .groupBy("batch_number", "load_month", "error_code")
        .agg(*to_aliased_columns(line_count="count(*)", amount=total("signed_amount")))
        .withColumns(
            to_column_map(share=f"line_count / max(line_count) OVER ({month_window})")
        )
        .filter("error_code IS NOT NULL")
        .withColumns(
            to_column_map(
                cause_rank=f"rank() OVER ({month_window} ORDER BY line_count DESC)"
            )
        )
    )
