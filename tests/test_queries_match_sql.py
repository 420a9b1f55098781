"""Every query with a SQL equivalent returns the same rows as DuckDB and has a scalable plan."""

import pytest

from ledgerloom.queries import (
    balances,
    balances_sql,
    cards,
    cards_sql,
    corrections,
    corrections_sql,
    files,
    files_sql,
    invoices,
    invoices_sql,
    lines,
    lines_sql,
    posting,
    posting_sql,
    reports,
    reports_sql,
)
from tests.support.plans import assert_scalable, recorded_frames
from tests.support.tables import assert_matches_sql

REFERENCE_SQL = {
    files.validate_files: files_sql.FILE_VERDICTS,
    files.quarantine_orphans: files_sql.ORPHAN_DETAILS,
    files.stage_to_interface: files_sql.STAGED_LINES,
    files.list_staged_batches: files_sql.STAGED_BATCHES,
    files.assign_fiscal_years: files_sql.DETAIL_YEARS,
    files.reconcile_payroll_batches: files_sql.PAYROLL_SECTIONS,
    files.validate_payroll_charges: files_sql.PAYROLL_CHARGES,
    files.report_file_overlaps: files_sql.FILE_OVERLAPS,
    files.find_resent_files: files_sql.RESENT_FILES,
    files.schedule_dependent_files: files_sql.FILE_WAVES,
    files.group_linked_files: files_sql.FILE_GROUPS,
    files.purge_staged_files: files_sql.PURGED_FILES,
    lines.list_fund_types: lines_sql.FUND_TYPES,
    lines.enrich_from_lookup: lines_sql.LINE_SETUPS,
    lines.assign_posting_period: lines_sql.POSTING_PERIODS,
    lines.map_transaction_codes: lines_sql.MAPPED_CODES,
    lines.derive_accounts: lines_sql.LINE_ACCOUNTS,
    lines.apply_budget_segments: lines_sql.BUDGET_ACCOUNTS,
    lines.check_required_fields: lines_sql.MISSING_FIELDS,
    lines.check_codes: lines_sql.LINE_CODE_ERRORS,
    lines.check_object_class: lines_sql.EXPENDITURE_TYPES,
    lines.check_project: lines_sql.LINE_PROJECTS,
    lines.check_task: lines_sql.LINE_TASKS,
    lines.check_fund_year: lines_sql.FUND_YEARS,
    lines.check_fund_exists: lines_sql.MATCHING_FUND_COUNTS,
    lines.validate_ledger_lines: lines_sql.LINE_ERRORS,
    balances.ledger_balances: balances_sql.LEDGER_BALANCES,
    balances.check_obligation_exists: balances_sql.OBLIGATIONS_FOUND,
    balances.check_obligation_balance: balances_sql.OBLIGATION_BALANCES,
    balances.check_receivable_balance: balances_sql.RECEIVABLE_BALANCES,
    balances.check_suspense_netting: balances_sql.SUSPENSE_NETS,
    balances.check_reversal_amount: balances_sql.REVERSAL_AMOUNTS,
    balances.check_deobligation: balances_sql.DEOBLIGATIONS,
    balances.check_receivable_reversal: balances_sql.RECEIVABLE_REVERSALS,
    balances.report_open_obligations: balances_sql.OPEN_OBLIGATIONS,
    balances.report_uncleared_suspense: balances_sql.UNCLEARED_SUSPENSE,
    balances.stream_ledger_balances: balances_sql.ACCOUNT_BALANCES,
    balances.age_open_receivables: balances_sql.OPEN_RECEIVABLES,
    balances.build_trial_balance: balances_sql.TRIAL_BALANCE,
    posting.backfill_posted_coding: posting_sql.BACKFILLED_CODING,
    posting.enforce_error_policy: posting_sql.POLICY_MOVES,
    posting.reject_documents: posting_sql.REJECTED_LINES,
    posting.archive_records: posting_sql.ARCHIVE_MOVES,
    posting.check_batch_setup: posting_sql.BATCH_OUTCOMES,
    posting.propagate_document_errors: posting_sql.SIBLING_FAILURES,
    posting.check_document_amounts: posting_sql.DOCUMENT_AMOUNTS,
    posting.check_funds: posting_sql.FUNDS_RESULTS,
    posting.list_funds_requests: posting_sql.FUNDS_REQUESTS,
    posting.render_error_report: posting_sql.ERROR_MESSAGES,
    posting.resolve_error_policy: posting_sql.POLICY_RECOMMENDATIONS,
    posting.generate_suspense_reversals: posting_sql.SUSPENSE_REVERSALS,
    posting.build_accounting_events: posting_sql.ACCOUNTING_EVENTS,
    posting.apply_posting_results: posting_sql.POSTING_RESULTS,
    posting.reset_for_reprocessing: posting_sql.RESET_LINES,
    posting.summarize_runs: posting_sql.RUN_SUMMARIES,
    posting.summarize_feeder_errors: posting_sql.FEEDER_ERROR_RANKS,
    cards.waive_card_exceptions: cards_sql.WAIVED_TRANSACTIONS,
    cards.resolve_unapproved_orders: cards_sql.RESOLVED_TRANSACTIONS,
    cards.classify_card_exceptions: cards_sql.TRACKED_EXCEPTIONS,
    cards.find_replacement_orders: cards_sql.REPLACEMENT_ORDERS,
    cards.relink_card_orders: cards_sql.RELINKED_TRANSACTIONS,
    cards.unmatch_card_transactions: cards_sql.UNMATCHED_TRANSACTIONS,
    cards.settle_card_requests: cards_sql.SETTLED_REQUESTS,
    cards.age_card_exceptions: cards_sql.CARD_BACKLOGS,
    cards.stream_card_exceptions: cards_sql.DAILY_EXCEPTIONS,
    invoices.repair_interface_invoices: invoices_sql.REPAIRED_LINES,
    invoices.adjust_card_invoices: invoices_sql.ADJUSTED_INVOICES,
    invoices.clear_pay_alone: invoices_sql.CLEARED_FLAGS,
    invoices.rebook_final_match_holds: invoices_sql.REBOOKED_DISTS,
    invoices.balance_invoice_variance: invoices_sql.BALANCING_DISTS,
    invoices.cap_billed_quantity: invoices_sql.CAPPED_SHIPMENTS,
    invoices.trace_card_purchases: invoices_sql.PURCHASE_STATES,
    invoices.reconcile_order_billing: invoices_sql.SHIPMENT_BILLING,
    cards.preview_card_statements: cards_sql.CARD_STATEMENTS,
    posting.export_ledger_journals: posting_sql.LEDGER_JOURNALS,
    posting.report_period_postings: posting_sql.PERIOD_POSTINGS,
    posting.fold_archive_balances: posting_sql.ARCHIVE_BALANCES,
    reports.reconcile_grants: reports_sql.GRANT_LEDGER,
    reports.list_vendor_changes: reports_sql.VENDOR_CHANGES,
    reports.snapshot_item_prices: reports_sql.ITEM_PRICES,
    reports.resolve_short_years: reports_sql.EXPANDED_FISCAL_YEARS,
    reports.match_awards_to_orders: reports_sql.AWARD_ORDERS,
    reports.summarize_grants: reports_sql.GRANT_TOTALS,
    corrections.apply_guarded_fix: corrections_sql.GUARDED_FIXES,
    corrections.reassign_journal_ledger: corrections_sql.REASSIGNED_JOURNALS,
}


@pytest.mark.parametrize("data", ["sample", "hostile"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_against_sql(request, spark, folders, side_by_side, query, data):
    def check(query, data):
        with recorded_frames() as frames:
            result = query(spark, folders[data])
        assert_matches_sql(result, REFERENCE_SQL[query], folders[data])
        assert_scalable([*frames, result])

    side_by_side(request, check)
