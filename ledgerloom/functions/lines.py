"""Shared keys and SQL expressions for ledger lines.

Line status codes: N (new), V (valid), P (posted), E (error), R (rejected) and U (unprocessed).
"""

from ledgerloom.functions.sql import EMPTY_STRING_ARRAY, is_in, lit, all_not_null
from ledgerloom.settings import Codes

MONEY_TOTAL_TYPE = "DECIMAL(28,2)"

BATCH = ["file_name", "batch_number"]
BALANCE_KEY = ["doc_key", "can_fy", "can", "object_class"]

DOC_KEY = "nullif(trim(concat_ws('', document_ref, document_number)), '')"
HAS_BALANCE_KEY = all_not_null(*BALANCE_KEY)
IS_ACTIVE = "(record_status IN ('N', 'V', 'P'))"
IS_PENDING = "(record_status IN ('N', 'V'))"
IS_REVERSAL = "(reverse_code <=> '2')"
SIGNED_AMOUNT = f"coalesce(IF({IS_REVERSAL}, -amount, amount), 0)"
# A line with an invalid reverse code has no defined sign, so it contributes 0 to document-level totals.
COUNTED_AMOUNT = f"IF(reverse_code IN ('1', '2'), {SIGNED_AMOUNT}, 0)"

ERROR_CODES = f"coalesce(error_codes, {EMPTY_STRING_ARRAY})"
ERROR_TEXT = "IF(array_size(error_codes) > 0, array_join(error_codes, ','), NULL)"


def total(amount: str = SIGNED_AMOUNT, where: str | None = None) -> str:
    """Build an aggregate that sums ``amount``, optionally filtered by ``where``, and defaults to 0."""
    filtered_amount = amount if where is None else f"IF({where}, {amount}, NULL)"
    return f"CAST(coalesce(sum({filtered_amount}), 0) AS {MONEY_TOTAL_TYPE})"


def _paired_batch_number(feeder: str, codes: Codes) -> str:
    is_paired = is_in("batch_number", (codes.obligation_feeder, codes.payment_feeder))
    return f"IF({is_paired}, {lit(feeder)}, batch_number)"


def obligation_feeder(codes: Codes) -> str:
    """Return the feeder that books a line's obligations."""
    return _paired_batch_number(codes.obligation_feeder, codes)


def payment_feeder(codes: Codes) -> str:
    """Return the feeder that books payments against a line's obligations."""
    return _paired_batch_number(codes.payment_feeder, codes)
