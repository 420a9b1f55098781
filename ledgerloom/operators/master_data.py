"""Effective-dated master data (lookups and projects) used to validate rows."""

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from ledgerloom.functions.sql import to_column_map, lit, to_aliased_columns
from ledgerloom.functions.text import parse_digits, longest_literal, pattern_to_regex
from ledgerloom.operators.scale import estimate_table_bytes
from ledgerloom.settings import DEFAULT_CODES, Codes

# Master data up to this size on disk is coalesced to one partition and broadcast.
SMALL_BYTES = 8 << 20


class MasterData:
    """Lookups and projects as of a given date.

    Every dimension is deduplicated on its join key before it is joined, so that duplicate
    configuration rows never cause join fan-out.
    """

    def __init__(
        self,
        lookups: DataFrame,
        projects: DataFrame,
        today: date,
        codes: Codes = DEFAULT_CODES,
    ):
        self.today = today
        self.codes = codes
        self.is_small = (
            estimate_table_bytes(lookups) + estimate_table_bytes(projects)
            <= SMALL_BYTES
        )
        self._lookups = lookups.coalesce(1) if self.is_small else lookups
        self.projects = projects.coalesce(1) if self.is_small else projects
        as_of_date = lit(today)
        self._active = (
            f"coalesce(enabled_flag, 'Y') = 'Y' AND coalesce(start_date, {as_of_date}) <= {as_of_date}"
            f" AND coalesce(end_date, {as_of_date}) >= {as_of_date}"
        )

    def attach(
        self,
        rows: DataFrame,
        dimension: DataFrame,
        on: str | Sequence[str],
        how: str = "left",
    ) -> DataFrame:
        """Join rows to a dimension derived from master data, broadcasting it if the master data is small."""
        return rows.join(broadcast(dimension) if self.is_small else dimension, on, how)

    def lookups(self, lookup_type: str, active: bool = False) -> DataFrame:
        """Return the lookups of a type; with ``active``, only those enabled and effective today."""
        return self._lookups.filter(
            f"lookup_type = {lit(lookup_type)} AND {self._active if active else 'true'}"
        )

    def first_lookup(
        self, lookup_type: str, key: str, code: str = "lookup_code", **value_exprs: str
    ) -> DataFrame:
        """Return the values of the lookup with the lowest id, active or not, per ``code`` (aliased as ``key``)."""
        agg_exprs = {
            name: f"min_by({expr}, lookup_id)" for name, expr in value_exprs.items()
        }
        return (
            self.lookups(lookup_type)
            .groupBy(*to_aliased_columns(**{key: code}))
            .agg(*to_aliased_columns(**agg_exprs))
        )

    @staticmethod
    def sole(lookups: DataFrame, key: str, **value_exprs: str) -> DataFrame:
        """Return the values of each code that occurs exactly once. Duplicated codes are treated as missing."""
        agg_exprs = {name: f"any_value({expr})" for name, expr in value_exprs.items()}
        match_counts = lookups.groupBy(*to_aliased_columns(**{key: "lookup_code"})).agg(
            *to_aliased_columns(matches="count(*)", **agg_exprs)
        )
        return match_counts.filter("matches = 1").drop("matches")

    def patterns(self, lookup_type: str) -> DataFrame:
        """Return the message patterns of a type as ``pattern`` structs of ``literal``, ``regex`` and ``label``."""
        pattern_fields = f"{longest_literal('lookup_code')} AS literal, {pattern_to_regex('lookup_code')} AS regex"
        return (
            self.lookups(lookup_type)
            .selectExpr(f"struct({pattern_fields}, meaning AS label) AS pattern")
            .distinct()
        )

    @cached_property
    def tcodes(self) -> DataFrame:
        """The setup of each transaction code that has exactly one active row."""
        return self.sole(
            self.lookups("TCODE", active=True),
            "tcode",
            tcode_found="true",
            balance_flag="attribute1",
            paired_tcode="attribute5",
            suspense_tcode="attribute6",
        )

    @cached_property
    def periods(self) -> DataFrame:
        """Accounting periods. Status is O (open), F (future) or C (closed)."""
        return self.lookups("PERIOD").selectExpr(
            "lookup_id",
            "lookup_code AS period_name",
            "start_date",
            "end_date",
            f"{parse_digits('attribute1', 4)} AS period_year",
            "attribute2 AS status",
            "attribute3 <=> 'N' AS regular",
        )

    @cached_property
    def current_projects(self) -> DataFrame:
        return self.projects.filter(f"template_flag = 'N' AND {self._active}")

    @cached_property
    def chargeable_projects(self) -> DataFrame:
        return self.current_projects.filter("project_status = 'APPROVED'")

    @cached_property
    def accounts(self) -> DataFrame:
        """The ``project_account`` of the project with the lowest id per account code, regardless of status."""
        return self.projects.groupBy("can").agg(
            *to_aliased_columns(project_account="min_by(account_string, project_id)")
        )


def with_tcode_setup(lines: DataFrame, master: MasterData) -> DataFrame:
    """Add ``tcode_found``, ``balance_flag``, ``paired_tcode`` and ``suspense_tcode``."""
    return master.attach(lines, master.tcodes, "tcode").withColumns(
        to_column_map(tcode_found="tcode_found IS NOT NULL")
    )


def with_feeder_setup(lines: DataFrame, master: MasterData) -> DataFrame:
    """Add ``feeder_found``, ``feeder_name`` and ``journal_category``."""
    feeders = master.sole(
        master.lookups("BATCH", active=True).filter("attribute2 IS NOT NULL"),
        "batch_number",
        feeder_name="meaning",
        journal_category="attribute2",
    )
    return master.attach(lines, feeders, "batch_number").withColumns(
        to_column_map(feeder_found="journal_category IS NOT NULL")
    )


def fund_types(master: MasterData) -> DataFrame:
    """Return the fund dimension: every fund and its type, including cancelled funds."""
    return master.lookups("FUND").selectExpr(
        "lookup_code AS fund", "attribute2 AS fund_type"
    )
