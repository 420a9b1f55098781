"""Each payee's current bank account, updated incrementally from direct-deposit files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.sql import to_aliased_columns
from ledgerloom.operators import bank
from ledgerloom.operators.scale import measure, running_count
from ledgerloom.plans.common import Feed, with_audit_columns
from ledgerloom.settings import Run
from ledgerloom.sources.inbox import Inbox
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.warehouse import Append, Change, Replace, Warehouse
from ledgerloom.streaming.triggers import BYTES_PER_TRIGGER, start_file_stream


def stream_bank_accounts(
    warehouse: Warehouse,
    run: Run,
    inbox: Inbox,
    files_per_trigger: int | None = None,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> StreamingQuery:
    """Upsert ``bank_accounts`` by tax id, and quarantine incomplete records.

    Storing each payee's full account history keeps the counts exact and prevents a late-arriving
    file with an old pay date from overwriting a newer account.
    """

    def build_changes(records_df: DataFrame) -> dict[str, Change]:
        file_stats = measure(
            records_df.groupBy("file_name").agg(
                *to_aliased_columns(
                    received_at="max(received_at)", record_count="count(*)"
                )
            )
        )
        parsed_df = materialize(
            bank.parse_bank_records(running_count(records_df, "record_no"))
        )
        complete_df = file_stats.attach(
            parsed_df.filter(bank.IS_COMPLETE),
            file_stats.rows,
            ["file_name"],
            spread_by="record_no",
        )
        observations_df = bank.to_account_observations(complete_df)
        affected_partitions = warehouse.partitions_of(
            "bank_account_history", observations_df
        )
        existing_df = warehouse.find("bank_account_history", affected_partitions)
        history_df = bank.build_account_history(
            observations_df
            if existing_df is None
            else observations_df.unionByName(existing_df)
        )
        incomplete_df = parsed_df.filter(f"NOT {bank.IS_COMPLETE}").select(
            "file_name", "record_no", "record_text"
        )
        return {
            "bank_account_history": Replace(history_df, affected_partitions),
            "bank_accounts": Replace(
                bank.get_current_accounts(history_df), affected_partitions
            ),
            "bank_account_rejects": Append(with_audit_columns(incomplete_df, run)),
            "bank_account_files": Append(with_audit_columns(file_stats.rows, run)),
        }

    feed = Feed(warehouse, run, inbox, "bank_account")
    return start_file_stream(
        feed,
        "stream_bank_accounts",
        build_changes,
        files_per_trigger,
        bytes_per_trigger,
    )
