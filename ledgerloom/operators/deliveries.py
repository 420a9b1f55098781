"""Derive each delivered file's status from the per-run processing log of its objects."""

from datetime import date

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import to_column_map, first_label, lit, to_aliased_columns

IS_NOT_LOADED = "(state NOT IN ('LOADED', 'ALREADY_LOADED'))"


def get_latest_delivery_states(object_log: DataFrame, today: date) -> DataFrame:
    """Return one row per file with the ``state`` from its latest run: LOADED or a problem code.

    The root cause takes precedence over the INCOMPLETE status of the file's other parts, and ``bad_object`` is the
    first object to fix. For a blocked file, ``refused_runs`` counts runs since it was last LOADED or ALREADY_LOADED,
    and ``waiting_days`` counts days since the first of them. Runs with the same timestamp and request id count as one.
    """
    is_root_cause = "problem IN ('BAD_NAME', 'UNREADABLE')"
    loaded_state = first_label(
        ("ALREADY_LOADED", "bool_or(problem = 'ALREADY_LOADED')"),
        ("LOADED", "bool_or(problem IS NULL)"),
    )
    file_runs = object_log.groupBy(
        "file_name", *to_aliased_columns(run="struct(created_at, request_id)")
    ).agg(
        *to_aliased_columns(
            dealt_with=loaded_state,
            cause=f"min(struct(problem, stored_as)) FILTER (WHERE {is_root_cause})",
        )
    )
    last_loaded_run = "max(nvl2(dealt_with, run, NULL)) OVER (PARTITION BY file_name)"
    flagged_runs = file_runs.withColumns(
        to_column_map(still_refused=f"(run <= {last_loaded_run}) IS NOT TRUE")
    )
    return flagged_runs.groupBy("file_name").agg(
        *to_aliased_columns(
            state="max_by(coalesce(dealt_with, cause.problem, 'INCOMPLETE'), run)",
            bad_object="max_by(IF(still_refused, cause.stored_as, NULL), run)",
            refused_runs="count_if(still_refused)",
            waiting_days=f"datediff({lit(today)}, date(min(IF(still_refused, run.created_at, NULL))))",
        )
    )
