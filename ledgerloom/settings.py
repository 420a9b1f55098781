"""Site-specific and per-run configuration."""

from dataclasses import dataclass
from datetime import date, datetime


@dataclass(frozen=True)
class Codes:
    """Site-specific codes used by the business rules."""

    # Transaction codes.
    commitment: str = "040"
    obligation: str = "050"
    grant_obligations: tuple[str, ...] = ("050", "059")
    receivables: tuple[str, ...] = ("132", "133", "139")
    payments: tuple[str, ...] = ("181", "191")
    collections: tuple[str, ...] = ("220", "224", "232")
    revenue: str = "221"
    suspense: str = "241"
    budget: str = "310"

    # Feeder systems. The first two are paired: the payment feeder pays the obligation feeder's obligations.
    obligation_feeder: str = "Q1"
    payment_feeder: str = "Q2"
    adjustment_feeder: str = "QR"
    cash_feeder: str = "CD"
    trusted_feeder: str = "3Z"
    default_policy_feeder: str = "DT"
    legacy_grant_feeder: str = "85"

    # Accounts and journals.
    pooled_fund_prefix: str = "080566"
    royalty_decade: int = 2010
    event_category: str = "SERVICE"

    # Scope of the card, policy and price jobs.
    card_program: str = "PRG1"
    policy_role: str = "SCHEDULER"
    price_org: int = 477

    @property
    def one_sided(self) -> tuple[str, ...]:
        """Transaction codes whose documents are not required to have equal totals across codes."""
        return (*self.receivables, *self.collections, self.suspense)


DEFAULT_CODES = Codes()


@dataclass(frozen=True)
class Run:
    """Context for a job run. Jobs use ``as_of`` instead of the system clock, so runs are reproducible."""

    as_of: datetime
    request_id: int = 1
    user: str = "batch"
    codes: Codes = DEFAULT_CODES

    @property
    def today(self) -> date:
        return self.as_of.date()
