"""Synthetic tables with a high proportion of edge cases.

Values are sampled from small pools so that ties, duplicates, near matches and nulls occur in every combination.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support.rows import run_log_entry, ledger_entry, line, manual

_NUMBERS = ["100", "100  ", "10-0", "0100", "2-2", "33", "33", "", " ", "-", None, None]
_NAMES = [
    "Main",
    "Main",
    "Main ",
    "Payroll",
    "Tax\n'two lines'",
    "",
    "APL Fund",
    "Maple",
    None,
]
_BALANCE_LABELS = ["Saldo disponível"] * 5 + ["SALDO DISPONÍVEL", "Saldo disponível  "]
_FEE_LABELS = ["Tarifas Pendentes", "tarifas pendentes "]
_OTHER_LABELS = [
    "Crédito",
    "Débito",
    "Saldo disponivel",
    " Saldo disponível",
    "Saldo disponível\n",
    "",
    None,
]
_AMOUNTS = [
    "5",
    "5",
    "5",
    "-5",
    "0",
    "0.01",
    "1.50",
    "2",
    "9",
    "18",
    "27.45",
    "40",
    "900",
]
_NEAR_MISSES = [
    "0",
    "0",
    "0",
    "0",
    "1",
    "2",
    "2.01",
    "-0.01",
    "-1",
    "-2",
    "5",
    "-5",
    "-10",
    "9",
    "100",
]
_LARGEST = Decimal("9999999999999999.99")

_BOUNDARY_DAYS = [
    "2023-12-31",
    "2024-01-01",
    "2024-02-29",
    "2025-06-15",
    "2025-11-30",
    "2025-12-01",
    "2026-02-02",
    "2026-02-03",
    "2026-02-28",
    "2026-03-13",
    "2026-04-01",
]
_DAYS = [datetime.fromisoformat(day) for day in _BOUNDARY_DAYS] + 2 * [
    datetime(2026, 3, d) for d in range(1, 13)
]
_TIMES_OF_DAY = [
    timedelta(0),
    timedelta(0),
    timedelta(hours=2, minutes=30),
    timedelta(days=1, microseconds=-1),
]
_DELAYS = [
    timedelta(hours=h, milliseconds=500) for h in (0, 0, 1, 20, 30, 100, 1500, -50)
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all six source tables. The output is deterministic for a given seed."""
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.05 else value

    def random_timestamp() -> datetime:
        return rng.choice(_DAYS) + rng.choice(_TIMES_OF_DAY)

    def random_load_time(posted: datetime) -> datetime | None:
        return maybe_null(posted + rng.choice(_DELAYS))

    def make_statement_line(
        account_id: int | None, posted: datetime, labels: list[str], amount: Decimal
    ) -> tuple:
        return line(
            account_id,
            maybe_null(posted),
            rng.choice(labels),
            maybe_null(amount),
            random_load_time(posted),
        )

    def shuffle_with_duplicates(rows: list[tuple]) -> list[tuple]:
        return rng.sample(rows, len(rows)) + rng.sample(rows, len(rows) // 10)

    account_ids = [178, 2**40, *range(1, 59)]
    account_numbers = ["178"] + rng.sample(_NUMBERS + [f"7{n}" for n in range(47)], 59)
    accounts = [(178, "178", "Fees")] + [
        (i, n, rng.choice(_NAMES))
        for i, n in zip(account_ids[1:], account_numbers[1:], strict=True)
    ]

    entries = []
    lines = []
    manual_balances = []
    monthly_balances = []
    for account_id in [*account_ids, 999, None]:
        history = []
        for _ in range(
            rng.choice([0, 1, 2, 3, 6, 12, 70] if account_id != 178 else [1, 2])
        ):
            posted, direction = random_timestamp(), rng.choice(
                [1, 1, 1, -1, -1, 0, None]
            )
            amount = _LARGEST if rng.random() < 0.005 else Decimal(rng.choice(_AMOUNTS))
            signed_amount = amount if direction == 1 else -amount
            history.append((posted.date(), signed_amount))
            for part in (
                [amount - 3, 1, 2] if amount > 9 and rng.random() < 0.15 else [amount]
            ):
                entries.append(
                    ledger_entry(
                        account_id,
                        maybe_null(posted),
                        direction,
                        maybe_null(part),
                        random_load_time(posted),
                    )
                )
            cleared = posted + timedelta(days=rng.choice([0, 0, 0, 1, 3, 4, 5, 6, -1]))
            for _ in range(rng.choice([0, 1, 1, 2])):
                lines.append(
                    make_statement_line(
                        account_id, cleared, _OTHER_LABELS, signed_amount
                    )
                )

        for _ in range(rng.choice([0, 1, 4, 12, 30] if account_id != 178 else [30])):
            posted = random_timestamp()
            reported_balance = sum(
                net for day, net in history if day <= posted.date()
            ) + Decimal(rng.choice(_NEAR_MISSES))
            reported_balance = (
                0
                if rng.random() < 0.2 or abs(reported_balance) > _LARGEST
                else reported_balance
            )
            if rng.random() < 0.25:
                manual_balances.append(
                    manual(
                        account_id,
                        maybe_null(posted),
                        maybe_null(reported_balance),
                        random_load_time(posted),
                    )
                )
                monthly_balances.append(
                    (
                        account_id,
                        maybe_null(posted.date()),
                        maybe_null(Decimal(reported_balance)),
                    )
                )
                continue
            lines.append(
                make_statement_line(
                    account_id, posted, _BALANCE_LABELS, reported_balance
                )
            )
            for _ in range(rng.choice([0, 0, 1, 2])):
                fee_amount = rng.choice(["-5", "-1.50", "-9", "3", None])
                lines.append(
                    line(
                        account_id,
                        posted,
                        rng.choice(_FEE_LABELS),
                        fee_amount,
                        random_load_time(posted),
                    )
                )

    # Synthetic error messages.
    errors = [
        None,
        "",
        " Timeout  after 30 s\nat step 4",
        "Timeout after 7 s ",
        "timeout\t1\r\nÉ",
    ]
    log_rows = [
        run_log_entry(
            rng.choice(["a", "a", "b", "B", "c"]),
            random_timestamp(),
            succeeded,
            None if succeeded else rng.choice(errors),
        )
        for succeeded in rng.choices([True, False], k=150)
    ]
    return {
        "accounts": accounts,
        "ledger_entries": rng.sample(entries, len(entries)),
        "statement_lines": shuffle_with_duplicates(lines),
        "manual_balances": shuffle_with_duplicates(manual_balances),
        "monthly_balances": shuffle_with_duplicates(monthly_balances),
        "run_log": shuffle_with_duplicates(
            [*log_rows, run_log_entry("starts_later", datetime(2026, 3, 20), False)]
        ),
    }
