"""Parse direct-deposit files and determine each payee's current bank account."""

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import to_column_map, to_aliased_columns, all_not_null
from ledgerloom.functions.text import to_short_date
from ledgerloom.sources.layouts import STANDARD_FEEDS, FeedLayout, fields

ACCOUNT_KEY = ["tax_id", "routing_number", "account_number"]
IS_COMPLETE = all_not_null(*ACCOUNT_KEY, "paid_on")


def parse_bank_records(
    numbered_records: DataFrame, layout: FeedLayout = STANDARD_FEEDS["BANK"]
) -> DataFrame:
    """Parse the records after each file's header and add ``paid_on``, the pay date or null if unparseable."""
    (deposit_type,), records = layout.record_types, numbered_records.filter(
        f"record_no > {layout.skipped_records}"
    )
    parsed_records = records.selectExpr(
        "file_name", "record_no", "record_text", *fields(deposit_type.fields)
    )
    return parsed_records.withColumns(to_column_map(paid_on=to_short_date("pay_date")))


def stage_accounts(records: DataFrame) -> DataFrame:
    """Format the pay date as MMDDYYYY and mark records as unprocessed, or ``rejected`` if the date is unparseable."""
    is_rejected = "(pay_date IS NOT NULL AND paid_on IS NULL)"
    return records.withColumns(
        to_column_map(
            pay_date="nvl2(paid_on, substr(pay_date, 1, 4) || year(paid_on), NULL)",
            record_status=f"IF({is_rejected}, NULL, 'U')",
            employee_type=f"IF({is_rejected}, NULL, 'O')",
            rejected=is_rejected,
        )
    ).drop("paid_on")


def to_account_observations(records: DataFrame) -> DataFrame:
    """Convert complete records to the account history schema. Records must include their file's ``received_at``."""
    return records.selectExpr(
        *ACCOUNT_KEY,
        "1L AS record_count",
        "struct(paid_on, received_at, file_name, record_no, payee_name, account_type) AS latest",
    )


def build_account_history(observations: DataFrame) -> DataFrame:
    """Aggregate observations to one row per payee and account. To merge histories, pass in their union."""
    return observations.groupBy(*ACCOUNT_KEY).agg(
        *to_aliased_columns(record_count="sum(record_count)", latest="max(latest)")
    )


def get_current_accounts(history: DataFrame) -> DataFrame:
    """Return the account with the latest pay date for each payee, breaking ties by latest file and record."""
    return (
        history.groupBy("tax_id")
        .agg(
            *to_aliased_columns(
                account="max(struct(latest, routing_number, account_number))",
                record_count="sum(record_count)",
                account_count="count(*)",
            )
        )
        .selectExpr(
            "tax_id",
            "account.latest.paid_on AS pay_date",
            "account.latest.payee_name",
            "account.routing_number",
            "account.account_number",
            "account.latest.account_type",
            "record_count",
            "account_count",
        )
    )
