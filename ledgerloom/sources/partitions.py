"""Partitioning schemes for warehouse tables, so that jobs read and rewrite only the partitions they need."""

# Partition name used for unpartitioned tables.
WHOLE = "0"
NO_PERIOD_PARTITION = "period-"
# Fiscal years are partitioned modulo this value, so mistyped years cannot inflate the partition count.
YEAR_CYCLE = 16

# Period names are sanitized for use in paths; names that sanitize to the same value share a partition.
_PERIOD_PARTITION_EXPR = f"'{NO_PERIOD_PARTITION}' || coalesce(lower(regexp_replace(left(period_name, 40), '[^A-Za-z0-9-]', '_')), '')"


def _id_range_expr(column: str) -> str:
    """Return a SQL expression that groups ids into contiguous ranges, since jobs mostly update recent rows."""
    return f"shiftright(bigint({column}), 16)"


# Hash partition keys for mutable tables. Equal key values map to the same bucket in every table.
_HASH_PARTITION_KEYS = {
    "interface_lines": "file_name",
    "interface_batches": "file_name",
    "billing_staging": "file_name",
    "funds_requests": "file_name",
    "funds_audit": "file_name",
    "accounting_events": "file_name",
    "archive_balances": "doc_key",
    "archive_schedules": "schedule_number",
    "card_transactions": _id_range_expr("transaction_id"),
    "card_changes": _id_range_expr("transaction_id"),
    "invoices": _id_range_expr("invoice_id"),
    "invoice_conflicts": _id_range_expr("invoice_line_id"),
    "purchase_orders": _id_range_expr("po_header_id"),
    "journals": _id_range_expr("header_id"),
    "account_balances": "can",
    "bank_accounts": "tax_id",
    "bank_account_history": "tax_id",
    "card_exception_requests": "created_on",
    "card_exception_counts": "created_on",
}
# Append-only tables. If a table is also hash-partitioned, rows move to their period partition once ``archived``.
_PERIOD_PARTITIONED_TABLES = (
    "archive_lines",
    "exported_lines",
    "journal_import",
    "funds_requests",
    "funds_audit",
    "accounting_events",
)
# Hash-partitioned tables that are also partitioned by fiscal year, since runs rarely touch older years.
_YEAR_PARTITION_KEYS = {"archive_balances": "can_fy"}

PARTITIONED_TABLES = frozenset((*_HASH_PARTITION_KEYS, *_PERIOD_PARTITIONED_TABLES))


def get_partition_expr(table: str, num_buckets: int) -> str | None:
    """Return a SQL expression for a row's partition name, or None if the table is unpartitioned."""
    bucket_expr = (
        f"string(pmod(hash({_HASH_PARTITION_KEYS[table]}), {num_buckets}))"
        if table in _HASH_PARTITION_KEYS and num_buckets > 1
        else None
    )
    if bucket_expr and table in _YEAR_PARTITION_KEYS:
        return f"'year-' || pmod(coalesce({_YEAR_PARTITION_KEYS[table]}, 0), {YEAR_CYCLE}) || '-' || {bucket_expr}"
    if table not in _PERIOD_PARTITIONED_TABLES:
        return bucket_expr
    return (
        f"IF(archived, {_PERIOD_PARTITION_EXPR}, {bucket_expr or repr(WHOLE)})"
        if table in _HASH_PARTITION_KEYS
        else _PERIOD_PARTITION_EXPR
    )
