"""Finance back-office jobs on Spark: feeder files, ledger posting, cards, invoices and reports."""

from ledgerloom.settings import Codes, Run
from ledgerloom.sources.inbox import Inbox
from ledgerloom.sources.warehouse import Warehouse

__all__ = ["Codes", "Inbox", "Run", "Warehouse"]
