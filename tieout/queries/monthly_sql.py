"""Plain SQL equivalents of the month-end queries under the default rules."""

from tieout.queries.ledger_sql import (
    ACTIVE_ACCOUNTS_SQL,
    LONG_PERIOD_SQL,
    NUMBERS_SQL,
    SIGNED_ENTRIES_SQL,
)

MONTHLY_BANK_TOTALS_SQL = f"""
SELECT account_number, period, sum(bank_balance) AS total
FROM monthly_balances JOIN ({NUMBERS_SQL}) USING (account_id)
SEMI JOIN ({ACTIVE_ACCOUNTS_SQL}) USING (account_number)
WHERE period >= DATE '2024-01-01' GROUP BY ALL
"""

MONTHLY_BANK_TOTALS_NORMALIZED_SQL = f"""
WITH bare AS (SELECT account_id, replace(account_number, '-', '') AS account_number FROM ({NUMBERS_SQL}))
SELECT account_number, period, sum(bank_balance) AS total
FROM monthly_balances JOIN bare USING (account_id) SEMI JOIN ({ACTIVE_ACCOUNTS_SQL}) USING (account_number)
WHERE period >= DATE '2024-01-01' GROUP BY ALL
"""

MONTHLY_LEDGER_ROLLFORWARD_SQL = f"""
WITH booked AS (SELECT *, date_trunc('month', day)::DATE AS booked_in FROM ({SIGNED_ENTRIES_SQL})),
grid AS (SELECT account_id, unnest(generate_series(min(booked_in), DATE '2026-03-01', INTERVAL 1 MONTH))::DATE AS month
         FROM booked GROUP BY account_id)
SELECT account_id, month,
       coalesce(sum(signed_amount) FILTER (booked_in IS NULL OR booked_in < month), 0) AS opening,
       coalesce(sum(amount) FILTER (booked_in = month AND side = 'credit'), 0) AS credits,
       coalesce(sum(amount) FILTER (booked_in = month AND side = 'debit'), 0) AS debits,
       opening + credits - debits AS closing
FROM grid JOIN booked USING (account_id) GROUP BY 1, 2
"""

MONTH_END_RECONCILIATION_SQL = f"""
WITH stored AS (
    SELECT account_id, date_trunc('month', period)::DATE AS month,
           first(bank_balance ORDER BY period DESC, bank_balance DESC) AS bank_balance
    FROM monthly_balances
    WHERE account_id IS NOT NULL AND bank_balance IS NOT NULL AND period >= DATE '2024-01-01' GROUP BY 1, 2)
SELECT account_id, month, bank_balance,
       coalesce(sum(signed_amount) FILTER (day IS NULL OR day <= last_day(month)), 0) AS ledger_balance,
       bank_balance - ledger_balance AS difference, difference BETWEEN 0 AND 2 AS matched
FROM stored LEFT JOIN ({SIGNED_ENTRIES_SQL}) USING (account_id) GROUP BY 1, 2, 3
"""

BACKDATED_RESTATEMENTS_SQL = f"""
WITH ends AS (SELECT day AS month_end FROM ({LONG_PERIOD_SQL}) WHERE day = last_day(day))
SELECT account_id, date_trunc('month', month_end)::DATE AS month, count(*) AS late_entries,
       coalesce(sum(signed_amount), 0) AS restated_by, max(recorded_at) AS settled_at
FROM ({SIGNED_ENTRIES_SQL}) JOIN ends ON day <= month_end AND recorded_at::DATE > month_end
WHERE account_id IS NOT NULL GROUP BY 1, 2
"""
