"""Immutable configuration for the reconciliation business rules."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

LEDGER_MODES = ("current", "historical")


@dataclass(frozen=True)
class Rules:
    """Reconciliation scope and match criteria. Derive variants with ``dataclasses.replace``.

    Attributes:
        as_of: Last day of the comparison period. It is fixed once per run; no operator reads the system clock.
        cutoff: First day of the comparison period.
        active_since: Start date for the long-range reports and for activity that marks an account as active.
        ledger_mode: ``"current"`` compares each day's bank balance with the current ledger balance;
            ``"historical"`` compares it with the ledger balance as of that day.
        credit_code: The ledger direction code that adds to a balance. Every other value subtracts.
        balance_label: The statement line type for the available balance.
        fee_label: The statement line type for a pending bank fee.
        fee_accounts: Account IDs for which a pending fee overrides a zero balance; ``None`` means all accounts.
        match_low: Minimum bank-minus-ledger difference that counts as a match.
        match_high: Maximum bank-minus-ledger difference that counts as a match.
        status_tolerance: Maximum difference that the status text reports as reconciled.
        grace_days: Days of lag allowed before an account is overdue.
        clearing_days: Calendar days the bank may take to clear a ledger entry.
        investment_marker: Case-insensitive substring of the account names to exclude from the report.
        never_marker: Case-insensitive substring that identifies the never-reconciled label.
        never_template: Template for that label; ``{months}`` is the number of month ends since the cutoff.
    """

    as_of: date
    cutoff: date = date(2025, 12, 1)
    active_since: date = date(2024, 1, 1)
    ledger_mode: str = "current"
    credit_code: int = 1
    balance_label: str = "Saldo disponível"
    fee_label: str = "Tarifas Pendentes"
    fee_accounts: frozenset[int] | None = frozenset({178})
    match_low: Decimal = Decimal("0.00")
    match_high: Decimal = Decimal("2.00")
    status_tolerance: Decimal = Decimal("1.00")
    grace_days: int = 1
    clearing_days: int = 5
    investment_marker: str = "APL"
    never_marker: str = "mais que"
    never_template: str = "mais que {months} meses."

    def __post_init__(self) -> None:
        if self.as_of < self.cutoff:
            raise ValueError(f"as_of {self.as_of} lies before the cutoff {self.cutoff}")
        if self.ledger_mode not in LEDGER_MODES:
            raise ValueError(
                f"ledger_mode must be one of {LEDGER_MODES}, not {self.ledger_mode!r}"
            )
        if not self.match_low <= 0 <= self.match_high:
            raise ValueError("the match band must include a difference of zero")
        if self.grace_days < 0 or self.clearing_days < 0:
            raise ValueError("grace_days and clearing_days cannot be negative")

    @property
    def period_days(self) -> int:
        """The number of calendar days in the comparison period."""
        return (self.as_of - self.cutoff).days + 1

    @property
    def never_label(self) -> str:
        """The lag label for an account that has not reconciled since the cutoff."""
        months = (
            12 * (self.as_of.year - self.cutoff.year)
            + self.as_of.month
            - self.cutoff.month
        )
        return self.never_template.format(months=months)
