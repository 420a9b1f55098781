"""Build balanced general ledger journals from posted billing lines."""

from pyspark.sql import DataFrame

from ledgerloom.functions.lines import SIGNED_AMOUNT, total
from ledgerloom.functions.sql import to_column_map, lit, to_aliased_columns
from ledgerloom.operators.derivation import derive_accounts, map_transaction_codes
from ledgerloom.operators.master_data import MasterData

JOURNAL_KEY = ["ledger_code", "batch_number", "period_name"]

_ENTRY_KEY = ["combination_id", "new_tcode"]


def journal_lines(
    posted_lines: DataFrame, master: MasterData, export_no: int
) -> DataFrame:
    """Map posted lines, which must already have a period, to journal lines. Journal ids are unique to each export.

    A line whose account has no combination defaults to combination 0, so that every journal is complete.
    """
    mapped_lines = map_transaction_codes(derive_accounts(posted_lines, master), master)
    journal_id = f"{lit(f'{export_no}-')} || left(sha2(to_json(struct({', '.join(JOURNAL_KEY)})), 256), 32) AS journal_id"
    return mapped_lines.selectExpr(
        "line_id",
        journal_id,
        *JOURNAL_KEY,
        *_ENTRY_KEY,
        "account_string",
        f"{SIGNED_AMOUNT} AS amount",
    )


def build_balanced_journals(lines: DataFrame, master: MasterData) -> DataFrame:
    """Aggregate each journal into one DETAIL row per combination and transaction code, plus a balancing OFFSET row."""
    details = lines.groupBy("journal_id", *JOURNAL_KEY, *_ENTRY_KEY).agg(
        *to_aliased_columns(kind="'DETAIL'", line_count="count(*)"),
        *to_aliased_columns(
            debit=total("amount", "amount > 0"), credit=total("-amount", "amount < 0")
        ),
    )
    offsets = details.groupBy("journal_id", *JOURNAL_KEY).agg(
        *to_aliased_columns(
            kind="'OFFSET'",
            line_count="0L",
            debit=total("credit"),
            credit=total("debit"),
        )
    )
    source, category = (
        f"coalesce(min_by(meaning, IF(lookup_code = {lit(code)}, lookup_id, NULL)), '')"
        for code in ("JOURNAL_SOURCE", "JOURNAL_CATEGORY")
    )
    prefix = (
        master.lookups("SETUP", active=True)
        .selectExpr(f"{source} || '-' || {category} || '-'")
        .scalar()
    )
    journal_rows = details.unionByName(offsets, allowMissingColumns=True).withColumn(
        "prefix", prefix
    )
    return journal_rows.withColumns(
        to_column_map(batch_name="prefix || batch_number")
    ).select(
        "journal_id",
        *JOURNAL_KEY,
        "kind",
        *_ENTRY_KEY,
        "batch_name",
        "line_count",
        "debit",
        "credit",
    )
