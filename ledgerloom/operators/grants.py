"""Build a unified reconciliation ledger of grant transactions from the current and legacy systems."""

from pyspark.sql import DataFrame

from ledgerloom.functions import accounts
from ledgerloom.functions.fiscal import expand_year_digit
from ledgerloom.functions.lines import total
from ledgerloom.functions.sql import (
    to_column_map,
    first_label,
    is_in,
    lit,
    to_aliased_columns,
)
from ledgerloom.operators.master_data import MasterData

IS_LEGACY = is_in("origin", ("LEGACY_STAGING", "LEGACY_ARCHIVE"))
_IS_HISTORY = "(origin = 'HISTORY')"
_IS_FAILED = "(origin = 'INTERFACE')"


def resolve_short_years(transactions: DataFrame) -> DataFrame:
    """Return legacy rows with their single-digit year expanded to a ``fiscal_year`` near their run date."""
    return transactions.filter(IS_LEGACY).withColumns(
        to_column_map(fiscal_year=expand_year_digit("fy", "parm_date"))
    )


def _with_organization(transactions: DataFrame, master: MasterData) -> DataFrame:
    """Look up ``icd`` by project for history rows and by account combination for failed rows. Legacy rows keep theirs."""

    def organization_expr(account_col: str) -> str:
        return f"nullif({accounts.get_segment(account_col, accounts.ORGANIZATION)}, '')"

    project_orgs = master.attach(
        master.accounts.selectExpr(
            "can", f"{organization_expr('project_account')} AS org"
        ),
        master.first_lookup("ORG", "org", project_org="description"),
        "org",
    )
    combination_orgs = master.lookups("COMBINATION").selectExpr(
        "lookup_id AS combination_id",
        f"{organization_expr('lookup_code')} AS combination_org",
    )
    joined = master.attach(
        master.attach(transactions, project_orgs, "can"),
        combination_orgs,
        "combination_id",
    )
    return joined.withColumns(
        to_column_map(
            icd=f"CASE WHEN {_IS_HISTORY} THEN project_org WHEN {_IS_FAILED} THEN combination_org ELSE icd END"
        )
    )


def reconcile_grants(
    transactions: DataFrame, journals: DataFrame, master: MasterData
) -> DataFrame:
    """Normalize posted history, failed interface rows and the legacy grant batch to one schema, keeping duplicates."""
    codes = master.codes
    grant_transactions = transactions.filter(
        f"""{_IS_HISTORY} AND record_status = 'P' AND amount IS NOT NULL OR {_IS_FAILED} AND record_status = 'E'
        OR {IS_LEGACY} AND batch_number = {lit(codes.legacy_grant_feeder)}"""
    )
    # Join only the rows that can have a journal, to avoid shuffling the rest.
    has_journal = f"({_IS_HISTORY} AND amount <> 0 AND journal_id IS NOT NULL)"
    journal_dates = journals.selectExpr(
        "header_id AS journal_id", "CAST(posted_date AS DATE) AS post_date"
    )
    with_post_date = (
        grant_transactions.filter(f"NOT {has_journal}")
        .withColumns(
            to_column_map(post_date=f"IF({IS_LEGACY}, CAST(ledger_date AS DATE), NULL)")
        )
        .unionByName(
            grant_transactions.filter(has_journal).join(
                journal_dates, "journal_id", "left"
            )
        )
    )

    def report_date_expr(column: str) -> str:
        return f"IF({IS_LEGACY}, creation_date, CAST(CAST({column} AS DATE) AS TIMESTAMP_NTZ))"

    doc_type = first_label(
        ("Obligation", f"{IS_LEGACY} OR {is_in('tcode', codes.grant_obligations)}"),
        ("Commitment", f"tcode = {lit(codes.commitment)}"),
    )
    doc_status = first_label(
        ("Error", _IS_FAILED), ("Posted", "post_date IS NOT NULL"), otherwise="Unposted"
    )
    return _with_organization(with_post_date, master).selectExpr(
        "record_id",
        "grant_number",
        f"IF({IS_LEGACY}, CAST({expand_year_digit('fy', 'parm_date')} AS STRING), fy) AS fiscal_year",
        "can",
        "icd",
        "object_class",
        "amount",
        "tcode",
        "increase_or_decrease",
        "post_date",
        "document_number",
        "revision",
        "ein",
        f"{report_date_expr('accounting_date')} AS received_date",
        f"{report_date_expr('creation_date')} AS input_date",
        f"{doc_type} AS doc_type",
        f"{doc_status} AS doc_status",
        f"IF({IS_LEGACY}, NULL, appl_number) AS appl_number",
        f"IF({_IS_HISTORY}, sent_date, NULL) AS sent_date",
        f"IF({IS_LEGACY}, 'Legacy', txn_source) AS txn_source",
        f"IF({_IS_FAILED}, error_code, NULL) AS error_code",
        f"IF({_IS_FAILED}, error_message, NULL) AS error_message",
    )


def summarize_grants(ledger: DataFrame) -> DataFrame:
    """Aggregate the reconciliation ledger by fiscal year, organization and document type, with amounts per status."""
    signed_amount = "IF(increase_or_decrease = '2', -amount, amount)"
    status_totals = {
        f"{status.lower()}_amount": total(signed_amount, f"doc_status = '{status}'")
        for status in ("Posted", "Unposted", "Error")
    }
    return ledger.groupBy("fiscal_year", "icd", "doc_type").agg(
        *to_aliased_columns(
            row_count="count(*)",
            grant_count="count(DISTINCT grant_number)",
            **status_totals,
        )
    )
