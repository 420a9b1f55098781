"""Explicit schemas and readers for the back-office Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerloom.functions.lines import DOC_KEY, MONEY_TOTAL_TYPE
from ledgerloom.functions.sql import lit
from ledgerloom.session import prepare_for_ledger

MONEY = "DECIMAL(18,2)"
QUANTITY = "DECIMAL(18,5)"

# Each block of an inbound file spans 2**BLOCK_BITS record ids; see ``to_inbox_records``.
BLOCK_BITS = 16

# Account coding and accounting period of a posted line.
CODING_COLUMNS = {
    "project_id": "BIGINT",
    "project_number": "STRING",
    "org_code": "INT",
    "task_id": "BIGINT",
    "expenditure_type": "STRING",
}
PERIOD_COLUMNS = {"period_name": "STRING", "posting_date": "DATE"}

# Populated during posting; read as null from tables that lack them.
POSTING_COLUMNS = {
    "event_id": "STRING",
    "trigger_line_id": "BIGINT",
    "match_line_id": "BIGINT",
    **CODING_COLUMNS,
    **PERIOD_COLUMNS,
}

LINE_COLUMNS = {
    "line_id": "BIGINT",
    "tier": "STRING",
    "file_name": "STRING",
    "batch_number": "STRING",
    "request_id": "BIGINT",
    "line_number": "BIGINT",
    "ledger_code": "INT",
    "created_at": "TIMESTAMP_NTZ",
    "record_status": "STRING",
    "accounting_date": "DATE",
    "tcode": "STRING",
    "reverse_code": "STRING",
    "document_ref": "STRING",
    "document_number": "STRING",
    "can": "STRING",
    "task_number": "STRING",
    "can_fy": "INT",
    "object_class": "STRING",
    "amount": MONEY,
    "expenditure_item_date": "DATE",
    "schedule_number": "STRING",
    "suspense_code": "STRING",
    "ier": "STRING",
    "gl_code": "STRING",
    "primary_ein": "STRING",
    "error_codes": "ARRAY<STRING>",
    "funds_verdict": "STRING",
    "event_result": "STRING",
    "transfer_error": "STRING",
    "packets": f"ARRAY<STRUCT<result_code STRING, template_id BIGINT, actual_flag STRING, entered_dr {MONEY}>>",
    **POSTING_COLUMNS,
}

# Per-line responses from the funds and accounting systems.
RESPONSE_COLUMNS = ("funds_verdict", "event_result", "transfer_error", "packets")

_VALIDITY_SCHEMA = "enabled_flag STRING, start_date DATE, end_date DATE"
_CODING_SCHEMA = """project_number STRING, task_number STRING, expenditure_type STRING,
    expenditure_item_date DATE, expenditure_org STRING"""

SCHEMAS = {
    "inbound_records": """
        record_id BIGINT, feed STRING, file_name STRING, received_at TIMESTAMP_NTZ,
        expected_batch STRING, record_text STRING""",
    "ledger_lines": ", ".join(
        f"{name} {sql_type}" for name, sql_type in LINE_COLUMNS.items()
    ),
    "projects": f"""
        project_id BIGINT, can STRING, project_number STRING, account_string STRING,
        project_status STRING, template_flag STRING, org_code INT, {_VALIDITY_SCHEMA},
        tasks ARRAY<STRUCT<task_id BIGINT, task_number STRING, start_date DATE, end_date DATE>>""",
    "lookups": f"""
        lookup_id BIGINT, lookup_type STRING, lookup_code STRING, meaning STRING, description STRING,
        {_VALIDITY_SCHEMA}, attribute1 STRING, attribute2 STRING, attribute3 STRING, attribute4 STRING,
        attribute5 STRING, attribute6 STRING""",
    "card_transactions": f"""
        transaction_id BIGINT, transaction_type STRING, program_code STRING, stmt_period STRING,
        account_num STRING, amount {MONEY}, req_num STRING, po_num STRING, invoice_num STRING,
        txn_status STRING, paid_status STRING, dispute_flag STRING, dispute_reason STRING,
        dispute_txn_id BIGINT, clear_disp_cr_flag STRING, partial_flag STRING,
        auto_match_flag STRING, auto_match_date TIMESTAMP_NTZ,
        recon_lines ARRAY<STRUCT<line_number INT, can STRING, amount {MONEY}>>,
        actions ARRAY<STRUCT<action_date TIMESTAMP_NTZ, action_code STRING, action_reason STRING>>""",
    "card_changes": """
        transaction_id BIGINT, record_status STRING, error_code STRING, error_message STRING,
        creation_date TIMESTAMP_NTZ""",
    "purchase_orders": f"""
        po_header_id BIGINT, po_number STRING, po_status STRING, account_num STRING, req_num STRING,
        req_created TIMESTAMP_NTZ,
        shipments ARRAY<STRUCT<line_location_id BIGINT, closed_code STRING, quantity {QUANTITY},
            quantity_billed {QUANTITY}>>,
        distributions ARRAY<STRUCT<po_distribution_id BIGINT, line_location_id BIGINT, {_CODING_SCHEMA}>>""",
    "invoices": f"""
        invoice_id BIGINT, tier STRING, invoice_num STRING, invoice_source STRING, import_status STRING,
        invoice_amount {MONEY}, amount_paid {MONEY}, exclusive_payment_flag STRING,
        dists ARRAY<STRUCT<dist_id BIGINT, line_number INT, amount {MONEY_TOTAL_TYPE}, quantity_invoiced {QUANTITY},
            pa_quantity {QUANTITY}, quantity_variance {QUANTITY}, base_quantity_variance {QUANTITY},
            unit_price {QUANTITY}, po_distribution_id BIGINT, reversal_flag STRING,
            parent_reversal_id BIGINT, posted_flag STRING, description STRING, accounting_date DATE>>,
        holds ARRAY<STRUCT<hold_code STRING, line_location_id BIGINT, release_code STRING,
            status_flag STRING>>,
        interface_lines ARRAY<STRUCT<invoice_line_id BIGINT, po_number STRING, {_CODING_SCHEMA},
            reject_codes ARRAY<STRING>>>""",
    "journals": f"""
        header_id BIGINT, batch_id BIGINT, ledger_code INT, posted_date TIMESTAMP_NTZ,
        journal_lines ARRAY<STRUCT<line_number INT, ledger_code INT, gl_code STRING, amount {MONEY}>>""",
    "grant_transactions": f"""
        record_id BIGINT, origin STRING, record_status STRING, grant_number STRING, fy STRING,
        can STRING, object_class STRING, amount {MONEY}, tcode STRING, increase_or_decrease STRING,
        document_number STRING, revision STRING, ein STRING, accounting_date TIMESTAMP_NTZ,
        creation_date TIMESTAMP_NTZ, appl_number STRING, sent_date TIMESTAMP_NTZ, txn_source STRING,
        journal_id BIGINT, combination_id BIGINT, error_code STRING, error_message STRING,
        batch_number STRING, parm_date DATE, icd STRING, ledger_date TIMESTAMP_NTZ""",
    "award_versions": """
        dockey BIGINT, verkey BIGINT, docnum STRING, ordernum STRING, versionnum STRING,
        awardtype STRING, doctype STRING, award_status STRING, parent_key BIGINT, reason STRING,
        site_code STRING, vendor_code STRING, officer_key BIGINT, buyer_key BIGINT, owner_key BIGINT,
        addresses ARRAY<STRUCT<addrtype STRING, addresscode STRING>>""",
    "stock_items": f"""
        item_id BIGINT, org_code BIGINT, item_number STRING, description STRING, item_status STRING,
        unit_of_issue STRING, uom STRING, last_update_date TIMESTAMP_NTZ,
        list_lines ARRAY<STRUCT<product_attribute STRING, line_updated TIMESTAMP_NTZ,
            attribute_updated TIMESTAMP_NTZ>>,
        prices ARRAY<STRUCT<uom STRING, sale_price {QUANTITY}, final_sale_price {QUANTITY}>>""",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a folder of files."""
    return (
        prepare_for_ledger(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{folder}/{name}.parquet")
    )


def create_empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name]).limit(0)


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as a stream that picks up newly added files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # The file source accepts a folder or a glob but not a single file; the braces make the path a glob.
    return reader.parquet(f"{folder}/{{{name}}}.parquet")


def to_inbox_records(inbound_records: DataFrame) -> DataFrame:
    """Convert inbound rows to the record schema produced by ``Inbox``, keeping the ``feed`` column."""
    return inbound_records.selectExpr(
        "feed",
        "file_name",
        "received_at",
        "expected_batch",
        f"shiftright(record_id, {BLOCK_BITS}) AS block",
        "record_id AS ordinal",
        "record_text",
    )


def get_feed_records(inbound_records: DataFrame, feed: str) -> DataFrame:
    """Return one feed's inbound records in the ``Inbox`` record schema."""
    return to_inbox_records(inbound_records).filter(f"feed = {lit(feed)}").drop("feed")


def with_doc_key(lines: DataFrame) -> DataFrame:
    """Add ``doc_key``, which the line operators require but the tables do not store."""
    return lines.withColumn("doc_key", expr(DOC_KEY))


def as_stored_lines(lines: DataFrame, tier: str) -> DataFrame:
    """Conform ``lines`` to the stored line schema, setting ``tier`` and filling missing columns with null."""
    column_exprs = {
        **dict.fromkeys(LINE_COLUMNS, "NULL"),
        **{name: name for name in lines.columns},
        "tier": lit(tier),
    }
    projection = ", ".join(
        f"CAST({column_exprs[name]} AS {sql_type}) AS {name}"
        for name, sql_type in LINE_COLUMNS.items()
    )
    return lines.selectExpr(f"struct({projection}) AS line").select("line.*")
