"""Manage requests to the funds system and their responses. A response applies only to the request it answers.

A request is identified by ``request_digest``, a hash of all its fields. Each line has one request at a
time, and ``revision`` counts how many it has had. A request is in one of these states:

* ``OPEN``: awaiting a response. The line cannot be posted.
* ``ANSWERED``: ``funds_verdict`` holds the response, which may be null. It applies as long as the
  line still produces an identical request.
* ``WITHDRAWN``: the line has changed or no longer requires funds. Responses are ignored.
* ``DIRECT``: never opened, because the line already had a verdict when it reached posting.

Once a request has been opened for a line, any verdict on the line itself is ignored.

An approval must remain valid until its line is posted. If it *lapses* while a valid line is pending, the
line is reset to new and goes through all checks again.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerloom.functions.lines import IS_PENDING
from ledgerloom.functions.sql import (
    to_column_map,
    first_label,
    lit,
    to_aliased_columns,
    non_null_array,
)
from ledgerloom.operators.scale import measure

# Journal classification applied to every funds request.
FUNDS_JOURNAL = {
    "journal_source": "Purchasing",
    "journal_category": "Purchases",
    "transaction_code": "B204",
}

_COPIED_FIELDS = {
    **{name: name for name in ("line_id", "file_name", "batch_number", "doc_key")},
    "line_number": "coalesce(line_number, 1)",
    **{
        name: name
        for name in ("amount", "can_fy", "can", "object_class", "accounting_date")
    },
}
REQUEST_FIELDS = {
    **_COPIED_FIELDS,
    **{
        name: name
        for name in (
            "period_name",
            "project_id",
            "task_id",
            "org_code",
            "expenditure_type",
        )
    },
    **{name: lit(value) for name, value in FUNDS_JOURNAL.items()},
}

# Audit findings that require investigation.
AUDIT_VIOLATIONS = ("NO_LINE", "UNAPPROVED", "CHANGED")

_IS_ACTIVE = "(request_state IN ('OPEN', 'ANSWERED'))"


def _struct_expr(fields: dict[str, str]) -> str:
    return (
        "struct("
        + ", ".join(f"{expr} AS {name}" for name, expr in fields.items())
        + ")"
    )


_DIGEST = f"sha2(to_json({_struct_expr(REQUEST_FIELDS)}), 256)"


def create_requests(lines: DataFrame, archived: str = "false") -> DataFrame:
    """Create an initial request for each coded line flagged ``requested``: DIRECT if it has a verdict, else OPEN."""
    state_cols = to_aliased_columns(
        request_digest=_DIGEST,
        revision="1",
        request_state="nvl2(funds_verdict, 'DIRECT', 'OPEN')",
        funds_verdict="funds_verdict",
        archived=archived,
    )
    return lines.filter("requested").select(
        *to_aliased_columns(**REQUEST_FIELDS), *state_cols
    )


def _compare_with_requests(
    coded_lines: DataFrame, requests: DataFrame, recorded_only: bool
) -> DataFrame:
    """Return the ``recorded`` verdict (null for DIRECT requests) and any ``lapse`` reason for each line with a request."""
    is_unchanged = " AND ".join(
        f"request.{name} <=> {expr}" for name, expr in REQUEST_FIELDS.items()
    )
    lapse_reason = first_label(
        (None, "record_status <> 'V'"),
        ("WITHDRAWN", "request.request_state = 'WITHDRAWN'"),
        ("CHANGED", "NOT is_same"),
        (
            "UNANSWERED",
            f"request.request_state = 'OPEN' OR request.request_state = 'DIRECT' AND {recorded_only}",
        ),
        ("REFUSED", "NOT request.funds_verdict <=> 'PASS'"),
    )
    changed_fields = non_null_array(
        *(
            f"IF(request.{name} <=> {expr}, NULL, {lit(name)})"
            for name, expr in REQUEST_FIELDS.items()
        )
    )
    verdict = "struct(IF(is_same, request.funds_verdict, NULL) AS verdict)"
    comparison_cols = to_aliased_columns(
        recorded=f"IF(request.request_state = 'DIRECT', NULL, {verdict})",
        revision="request.revision",
        lapse=lapse_reason,
        changed_fields=f"IF(record_status = 'V', {changed_fields}, NULL)",
    )
    joined = coded_lines.join(
        requests.selectExpr("line_id", "struct(*) AS request"), "line_id"
    )
    return joined.withColumns(to_column_map(is_same=is_unchanged)).select(
        "line_id", *comparison_cols
    )


class Approvals:
    """Current funds approval status of pending lines, based on the stored ``requests``, if any.

    ``get_coded_lines`` returns the pending lines with their account coding and period. With
    ``recorded_only``, a verdict supplied on the line itself does not count as an approval.
    """

    def __init__(
        self,
        get_coded_lines: Callable[[], DataFrame],
        requests: DataFrame | None,
        recorded_only: bool = False,
    ):
        self._recorded_only = recorded_only
        self._judged = None
        if requests is not None:
            self._judged = measure(
                _compare_with_requests(get_coded_lines(), requests, recorded_only),
                lapsed="count(lapse)",
            )

    @property
    def lapses(self) -> DataFrame | None:
        """Valid lines that are no longer approved, with the request's ``revision``, or None if there are none.

        ``lapse`` is the first matching reason: WITHDRAWN, CHANGED (see ``changed_fields``), UNANSWERED or
        REFUSED. Valid lines that never had a request cannot lapse.
        """
        if self._judged is None or not self._judged.figures["lapsed"]:
            return None
        return self._judged.rows.filter("lapse IS NOT NULL").drop("recorded")

    def reopen(self, lines: DataFrame) -> DataFrame:
        """Reset the status to new for lines whose approval has lapsed."""
        if (lapses := self.lapses) is None:
            return lines
        joined = lines.join(
            self._judged.for_join(lapses.select("line_id", "lapse")), "line_id", "left"
        )
        return joined.withColumns(
            to_column_map(record_status="nvl2(lapse, 'N', record_status)")
        ).drop("lapse")

    def answer(self, lines: DataFrame) -> DataFrame:
        """Set ``funds_verdict`` on lines with a non-DIRECT request to the recorded response, or null if the line changed."""
        if self._recorded_only:
            lines = lines.withColumns(
                to_column_map(
                    funds_verdict="IF(record_status = 'N', NULL, funds_verdict)"
                )
            )
        if self._judged is None:
            return lines
        joined = lines.join(
            self._judged.for_join(self._judged.rows.select("line_id", "recorded")),
            "line_id",
            "left",
        )
        verdict = to_column_map(
            funds_verdict="nvl2(recorded, recorded.verdict, funds_verdict)"
        )
        return joined.withColumns(verdict).drop("recorded")


def _withdraw_requests(requests: DataFrame, condition: str = "true") -> DataFrame:
    state = f"IF({condition}, 'WITHDRAWN', request_state)"
    verdict = f"IF({condition}, NULL, funds_verdict)"
    return requests.withColumns(
        to_column_map(request_state=state, funds_verdict=verdict)
    )


def revise_requests(
    stored_requests: DataFrame, new_requests: DataFrame, processed_lines: DataFrame
) -> DataFrame:
    """Upsert a run's ``new_requests`` into the stored requests and return all rows with a ``changed`` flag.

    An active request with an unchanged digest keeps its state and response. ``processed_lines`` holds each
    ``line_id`` in the run, with the flags ``was_new`` (the line was eligible to request funds) and ``moves``
    (the line is being archived).
    """
    with_line_flags = stored_requests.join(
        processed_lines.select("line_id", "was_new", "moves"), "line_id", "left"
    )
    joined = with_line_flags.join(
        new_requests.selectExpr("line_id", "struct(*) AS raised"), "line_id", "full"
    ).withColumns(
        to_column_map(
            renewed=f"raised IS NOT NULL AND NOT raised.request_digest <=> IF({_IS_ACTIVE}, request_digest, NULL)",
            dropped=f"was_new AND raised IS NULL AND {_IS_ACTIVE}",
        )
    )
    updated_requests = _withdraw_requests(joined, "dropped").withColumns(
        to_column_map(archived="IF(dropped OR moves, moves, archived)")
    )
    new_revision_exprs = {
        name: f"raised.{name}" for name in stored_requests.columns
    } | {"revision": "coalesce(revision, 0) + 1"}
    upsert_exprs = {
        name: f"IF(renewed, {expr}, {name})"
        for name, expr in new_revision_exprs.items()
    }
    return updated_requests.select(
        *to_aliased_columns(
            **upsert_exprs, changed="(renewed OR dropped OR moves) IS TRUE"
        )
    )


def withdraw_stale_requests(
    stored_requests: DataFrame, corrected_lines: DataFrame
) -> DataFrame:
    """Return the active requests that no longer match their corrected lines, marked as WITHDRAWN.

    Changes to a line's account coding or period are only detected when its request is next generated.
    """
    current_values = corrected_lines.selectExpr(
        "line_id", f"{_struct_expr(_COPIED_FIELDS)} AS corrected"
    )
    stale_requests = stored_requests.join(current_values, "line_id").filter(
        f"{_IS_ACTIVE} AND NOT corrected <=> {_struct_expr(_COPIED_FIELDS)}"
    )
    return _withdraw_requests(stale_requests).select(*stored_requests.columns)


def match_responses(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each distinct response with its ``outcome`` and, if ACCEPTED, the matching ``request``.

    A response has a ``line_id``, a ``funds_verdict`` and an optional ``request_digest``. Without a digest it
    matches the line's first request, or is AMBIGUOUS if there are later revisions. The other outcomes are
    NO_REQUEST, OUTDATED, CONFLICTING (the input has multiple verdicts for one request) and REPEATED
    (the same response is already recorded). A later, different response overwrites the earlier one.
    """
    digest_expr = "request_digest" if "request_digest" in responses.columns else "NULL"
    normalized_responses = responses.select(
        *to_aliased_columns(
            line_id="bigint(line_id)",
            request_digest=f"string({digest_expr})",
            funds_verdict="string(funds_verdict)",
        )
    )
    current_requests = requests.selectExpr(
        "line_id", "struct(*) AS request", f"{_IS_ACTIVE} AS standing"
    )
    resolved_digest = to_column_map(
        request_digest="coalesce(request_digest, IF(request.revision = 1, request.request_digest, NULL))"
    )
    outcome = first_label(
        ("NO_REQUEST", "request IS NULL"),
        ("AMBIGUOUS", "request_digest IS NULL"),
        ("OUTDATED", "request_digest <> request.request_digest OR NOT standing"),
        ("CONFLICTING", "count(*) OVER (PARTITION BY line_id, request_digest) > 1"),
        (
            "REPEATED",
            "request.request_state = 'ANSWERED' AND request.funds_verdict <=> funds_verdict",
        ),
        otherwise="ACCEPTED",
    )
    joined = (
        normalized_responses.distinct()
        .join(current_requests, "line_id", "left")
        .withColumns(resolved_digest)
        .distinct()
    )
    return joined.withColumns(to_column_map(outcome=outcome)).selectExpr(
        *normalized_responses.columns,
        "outcome",
        "IF(outcome = 'ACCEPTED', request, NULL) AS request",
    )


def get_answered_requests(matched_responses: DataFrame) -> DataFrame:
    """Return the requests with an accepted response, marked as ANSWERED and updated with its verdict."""
    accepted = matched_responses.filter("outcome = 'ACCEPTED'").selectExpr(
        "request.*", "funds_verdict AS reply"
    )
    return accepted.withColumns(
        to_column_map(request_state="'ANSWERED'", funds_verdict="reply")
    ).drop("reply")


def audit_requests(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each request with its stored line and assign a ``finding``.

    For posted lines, the request is recomputed from the line. The finding is UNAPPROVED if the stored request
    did not pass (e.g. the line was manually set to posted), CHANGED if any field differs, and POSTED
    otherwise. Other requests are WITHDRAWN, UNANSWERED or REFUSED or, if they passed, PENDING while
    the line is pending and UNUSED otherwise. Requests with no match in ``lines`` are NO_LINE.
    """
    line_cols = to_aliased_columns(
        line_id="line_id",
        record_status="record_status",
        line_amount="amount",
        posted_digest=f"IF(record_status = 'P', {_DIGEST}, NULL)",
    )
    finding = first_label(
        ("NO_LINE", "record_status IS NULL"),
        ("UNAPPROVED", "record_status = 'P' AND NOT funds_verdict <=> 'PASS'"),
        ("CHANGED", "posted_digest <> request_digest"),
        ("POSTED", "record_status = 'P'"),
        ("WITHDRAWN", "request_state = 'WITHDRAWN'"),
        ("UNANSWERED", "request_state = 'OPEN'"),
        ("REFUSED", "NOT funds_verdict <=> 'PASS'"),
        ("PENDING", f"{IS_PENDING} AND NOT archived"),
        otherwise="UNUSED",
    )
    return requests.join(lines.select(*line_cols), "line_id", "left").selectExpr(
        "line_id",
        "file_name",
        "batch_number",
        "doc_key",
        "period_name",
        "amount AS requested_amount",
        "line_amount",
        "funds_verdict",
        "record_status",
        f"{finding} AS finding",
        "archived",
    )
