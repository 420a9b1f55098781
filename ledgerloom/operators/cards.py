"""Triage, waivers and backlog reporting for purchase-card transactions with stuck change requests."""

from pyspark.sql import DataFrame

from ledgerloom.functions.lines import total
from ledgerloom.functions.sql import (
    EMPTY_STRING_ARRAY,
    to_column_map,
    list_size,
    lit,
    to_aliased_columns,
)
from ledgerloom.operators.corrections import set_columns_where
from ledgerloom.operators.master_data import MasterData
from ledgerloom.operators.scale import null_safe_join, measure

# Target size of each block of patterns when master data is too large to collect into a single array.
PATTERN_BLOCK_BYTES = 1 << 20

IS_STUCK = "coalesce(record_status <> 'P', false)"

NULL_MESSAGE_LABEL = (
    "Error message is null, probably Amendment is in-process or never kicked-off"
)

# Column values that reset a transaction so it can be matched again.
UNMATCHED_VALUES = {
    "txn_status": "NEW",
    "req_num": None,
    "po_num": None,
    "dispute_reason": None,
    "dispute_txn_id": None,
    "auto_match_date": None,
    "dispute_flag": "N",
    "clear_disp_cr_flag": "N",
    "partial_flag": "N",
    "auto_match_flag": "N",
}


def get_program_cards(master: MasterData) -> DataFrame:
    """Return the cards in the site's card program with their cardholder names."""
    cards = master.lookups("CARD").filter(
        f"attribute1 = {lit(master.codes.card_program)}"
    )
    return cards.selectExpr(
        "lookup_code AS account_num", "meaning AS holder_name"
    ).distinct()


def with_labels(
    df: DataFrame, master: MasterData, lookup_type: str = "CARD_LABEL"
) -> DataFrame:
    """Add ``labels``, the distinct labels of the patterns that ``error_message`` matches.

    If master data is small, all patterns are collected into one array. Otherwise they are
    hash-partitioned into blocks, and each distinct message is joined to every block.
    """
    patterns = master.patterns(lookup_type)
    collect_patterns = to_aliased_columns(patterns="collect_list(pattern)")
    matching_labels = "filter(patterns, p -> contains(error_message, p.literal) AND error_message RLIKE p.regex).label"
    if master.is_small:
        df_with_patterns = df.withColumn(
            "patterns", patterns.select(*collect_patterns).scalar()
        )
        return df_with_patterns.withColumns(
            to_column_map(labels=f"array_distinct({matching_labels})")
        ).drop("patterns")
    measured_patterns = measure(patterns)
    num_blocks = measured_patterns.total_bytes // PATTERN_BLOCK_BYTES + 1
    blocks = measured_patterns.rows.groupBy(
        *to_aliased_columns(block=f"pmod(hash(pattern), {num_blocks})")
    ).agg(*collect_patterns)
    messages = (
        df.select("error_message")
        .distinct()
        .withColumns(to_column_map(block=f"explode(sequence(0, {num_blocks - 1}))"))
    )
    joined = measured_patterns.attach(
        messages, blocks, ["block"], spread_by="error_message"
    )
    labels = joined.groupBy("error_message").agg(
        *to_aliased_columns(
            labels=f"array_distinct(flatten(collect_set({matching_labels})))"
        )
    )
    return null_safe_join(df, labels, ["error_message"], "left").withColumns(
        to_column_map(labels=f"coalesce(labels, {EMPTY_STRING_ARRAY})")
    )


def with_waiver_flag(changes: DataFrame, master: MasterData) -> DataFrame:
    """Add ``waivable``, which is true for stuck requests whose error matches a waiver pattern."""
    labelled = with_labels(changes, master, "CARD_WAIVER")
    return labelled.withColumns(
        to_column_map(waivable=f"{IS_STUCK} AND array_size(labels) > 0")
    ).drop("labels")


def classify_exceptions(
    changes: DataFrame, transactions: DataFrame, master: MasterData
) -> DataFrame:
    """Return the distinct stuck requests on the program's cards, with one row per matching label.

    If no pattern matches, the message itself is used as the label. A request with a null message
    is only reported if it was created before today.
    """
    labels_expr = f"""CASE
        WHEN array_size(labels) > 0 THEN labels
        WHEN error_message IS NOT NULL THEN array(error_message)
        WHEN CAST(creation_date AS DATE) < {lit(master.today)} THEN array({lit(NULL_MESSAGE_LABEL)}) END"""
    requests = (
        changes.filter(IS_STUCK)
        .select("transaction_id", "creation_date", "error_message")
        .distinct()
    )
    labelled = with_labels(requests, master).selectExpr(
        "* EXCEPT (labels)", f"explode({labels_expr}) AS label"
    )
    program_transactions = master.attach(
        transactions, get_program_cards(master), "account_num", "inner"
    )
    return labelled.join(program_transactions, "transaction_id").selectExpr(
        "label",
        "transaction_id",
        "creation_date",
        "stmt_period",
        "account_num",
        "holder_name",
        "req_num",
        "po_num",
        "error_message",
    )


def waive_exceptions(
    changes: DataFrame, transactions: DataFrame, program: str
) -> DataFrame:
    """Apply waivers and return one row per transaction id with a ``waivable`` request.

    Reconciliation lines are cleared regardless of program, but only transactions in ``program``
    are reset. An id with no matching transaction has nulls for ``found`` and the transaction columns.
    """
    request_counts = (
        changes.groupBy("transaction_id")
        .agg(
            *to_aliased_columns(
                waived_requests="count_if(waivable)",
                remaining_requests="count_if(NOT waivable)",
            )
        )
        .filter("waived_requests > 0")
    )
    waived = request_counts.join(
        transactions.selectExpr("*", "true AS found"), "transaction_id", "left"
    ).withColumns(
        to_column_map(
            recon_lines_deleted=list_size("recon_lines"),
            was_reset=f"program_code <=> {lit(program)}",
        )
    )
    return set_columns_where(waived, UNMATCHED_VALUES, "was_reset").withColumns(
        to_column_map(recon_lines="slice(recon_lines, 1, 0)")
    )


def summarize_exception_aging(
    changes: DataFrame, transactions: DataFrame, master: MasterData
) -> DataFrame:
    """Summarize each card's stuck transactions: count, amount, age and number that can be waived."""
    stuck_transactions = (
        with_waiver_flag(changes.filter(IS_STUCK), master)
        .groupBy("transaction_id")
        .agg(
            *to_aliased_columns(
                age=f"datediff({lit(master.today)}, CAST(min(creation_date) AS DATE))",
                waivable="bool_and(waivable)",
            )
        )
    )
    return (
        transactions.filter(f"program_code = {lit(master.codes.card_program)}")
        .join(stuck_transactions, "transaction_id")
        .groupBy("account_num")
        .agg(
            *to_aliased_columns(
                stuck_transactions="count(*)",
                waivable_transactions="count_if(waivable)",
                over_30_days="count_if(age > 30)",
                stuck_amount=total("amount"),
                oldest_days="max(age)",
            )
        )
    )


def deduplicate_stuck_requests(changes: DataFrame) -> DataFrame:
    """Deduplicate stuck requests. Supports streaming, where the state store holds a hash instead of the message."""
    hash_expr = "unhex(sha2(to_json(array(record_status, error_code, error_message)), 256)) AS identity"
    stuck_requests = changes.filter(IS_STUCK).selectExpr(
        "transaction_id", "creation_date", "error_message", hash_expr
    )
    return stuck_requests.dropDuplicates(
        ["transaction_id", "creation_date", "identity"]
    ).drop("identity")


def count_daily_requests(requests: DataFrame, master: MasterData) -> DataFrame:
    """Count requests per day, label and transaction."""
    labels_expr = "IF(array_size(labels) > 0, labels, array(nvl2(error_message, 'Other', 'No message')))"
    return (
        with_labels(requests, master)
        .withColumns(to_column_map(labels="array_compact(labels)"))
        .selectExpr(
            "CAST(creation_date AS DATE) AS created_on",
            f"explode({labels_expr}) AS label",
            "transaction_id",
        )
        .groupBy("created_on", "label", "transaction_id")
        .agg(*to_aliased_columns(request_count="count(*)"))
    )


def summarize_daily_requests(daily_counts: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`count_daily_requests` into request and transaction counts per day and label."""
    return daily_counts.groupBy("created_on", "label").agg(
        *to_aliased_columns(
            request_count="sum(request_count)", transaction_count="count(*)"
        )
    )
