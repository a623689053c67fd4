"""Synthetic accounts as of 10 January 2026, each illustrating one reconciliation rule."""

from datetime import date
from decimal import Decimal

from tests.support.rows import balance, ledger_entry, fee, manual, bank_transaction

ACCOUNTS = [
    (1, "1001", "Exact"),
    (2, "1002", "Upper bound"),
    (3, "1003", "Over bound"),
    (4, "1004", "Bank lower"),
    (5, "1005", "One day"),
    (6, "1006", "Two days"),
    (7, "1007", "Moved since"),
    (178, "1008", "Fee account"),
    (9, "1009", "Fee control"),
    (10, "1010", "Main"),
    (11, "1010", "APL Main"),
    (12, "1012", "APL Fund"),
    (13, "1013", "Zero A"),
    (14, "1014", "Zero B"),
    (15, "1015", "Manual only"),
    (16, "1016", "No ledger"),
    (17, "101-7", "Two feeds"),
    (18, "1018", None),
]

LEDGER_ENTRIES = [
    *[
        ledger_entry(account_id, 5, 1, 100)
        for account_id in (2, 3, 4, 5, 6, 7, 12, 15, 17, 18)
    ],
    *[
        ledger_entry(1, 5, 1, 150),
        ledger_entry(1, 5, -1, 30),
        ledger_entry(1, 6, 0, 20),
    ],
    ledger_entry(7, 9, 1, 50),
    *[ledger_entry(account_id, 5, -1, 5) for account_id in (178, 9)],
    *[ledger_entry(10, 5, 1, 60), ledger_entry(11, 6, 1, 40)],
    *[
        ledger_entry(account_id, 5, direction, 10)
        for account_id in (13, 14)
        for direction in (1, -1)
    ],
]

STATEMENT_LINES = [
    *[balance(account_id, 9, 100) for account_id in (1, 10, 12, 18)],
    balance(2, 9, 102),
    balance(3, 9, "102.01"),
    balance(4, 9, "99.99"),
    *[balance(5, 8, 100), balance(5, 9, 500)],
    *[balance(6, 7, 100), bank_transaction(6, 9, 10)],
    balance(7, 7, 100),
    *[balance(178, 9, 0), fee(178, 9, -5)],
    *[balance(9, 9, 0), fee(9, 9, -5)],
    balance(13, 9, 0),
    balance(14, 7, 999),
    balance(16, 9, "1.50"),
    balance(17, 9, 500),
]

MONTHLY_BALANCES = [
    (10, date(2025, 12, 1), Decimal(60)),
    (11, date(2025, 12, 1), Decimal(40)),
    (17, date(2025, 12, 1), Decimal(100)),
    (16, date(2025, 12, 1), Decimal(7)),
    (1, date(2023, 12, 1), Decimal(9)),
]

TABLES = {
    "accounts": ACCOUNTS,
    "ledger_entries": LEDGER_ENTRIES,
    "statement_lines": STATEMENT_LINES,
    "manual_balances": [manual(15, 9, 100), manual(17, 9, 100)],
    "monthly_balances": MONTHLY_BALANCES,
}
