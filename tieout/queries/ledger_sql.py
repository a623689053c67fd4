"""SQL equivalents of the ledger queries under the default rules."""

NUMBERS_SQL = "SELECT account_id, rtrim(account_number, ' ') AS account_number, account_name FROM accounts"

SIGNED_ENTRIES_SQL = """
SELECT *, posted_at::DATE AS day,
       CASE WHEN direction = 1 THEN 'credit' ELSE 'debit' END AS side,
       CASE WHEN direction = 1 THEN amount ELSE -amount END AS signed_amount
FROM ledger_entries
"""

NUMBERED_ENTRIES_SQL = (
    f"SELECT * FROM ({SIGNED_ENTRIES_SQL}) JOIN ({NUMBERS_SQL}) USING (account_id)"
)

PERIOD_SQL = "SELECT unnest(generate_series(DATE '2025-12-01', DATE '2026-03-12', INTERVAL 1 DAY))::DATE AS day"

LONG_PERIOD_SQL = "SELECT unnest(generate_series(DATE '2024-01-01', DATE '2026-03-12', INTERVAL 1 DAY))::DATE AS day"

ATTACH_ACCOUNT_SQL = f"""
SELECT account_id, account_number, entry_id, posted_at, direction, amount, recorded_at
FROM ({NUMBERED_ENTRIES_SQL})
"""

ACCOUNT_NUMBER_COLLISIONS_SQL = f"""
SELECT replace(account_number, '-', '') AS bare_number,
       list_sort(list(DISTINCT account_number)) AS spellings,
       count(*) AS account_ids
FROM ({NUMBERS_SQL})
GROUP BY 1 HAVING count(DISTINCT account_number) > 1
"""

ACTIVE_ACCOUNTS_SQL = f"""
SELECT DISTINCT n.account_id, replace(n.account_number, '-', '') AS account_number
FROM ledger_entries e LEFT JOIN ({NUMBERS_SQL}) n ON n.account_id = e.account_id
WHERE e.posted_at >= DATE '2024-01-01'
"""

DAILY_NET_MOVEMENT_SQL = f"""
SELECT account_id, day, sum(signed_amount) AS net_movement, count(*) AS entries
FROM ({SIGNED_ENTRIES_SQL}) GROUP BY ALL
"""

RUNNING_BALANCE_SQL = f"""
SELECT account_id, account_number, day, net_movement,
       sum(net_movement) OVER (PARTITION BY account_id ORDER BY day NULLS FIRST) AS balance
FROM ({DAILY_NET_MOVEMENT_SQL}) JOIN ({NUMBERS_SQL}) USING (account_id)
"""

LAST_MOVEMENT_DATE_SQL = f"""
SELECT account_id, max(day) AS last_movement_date FROM ({NUMBERED_ENTRIES_SQL}) GROUP BY ALL
"""

CURRENT_BALANCE_SQL = f"""
SELECT account_number, max(day) AS last_movement_date, sum(signed_amount) AS ledger_balance
FROM ({NUMBERED_ENTRIES_SQL})
WHERE account_id IN (SELECT account_id FROM ledger_entries WHERE posted_at IS NOT NULL)
GROUP BY ALL
"""

CALENDAR_DAYS_SQL = f"""
SELECT day FROM ({PERIOD_SQL}) WHERE day >= (SELECT min(last_movement_date) FROM ({CURRENT_BALANCE_SQL}))
"""

SPREAD_CURRENT_BALANCE_SQL = f"""
SELECT account_number, unnest((SELECT list(day) FROM ({CALENDAR_DAYS_SQL}))) AS day, ledger_balance
FROM ({CURRENT_BALANCE_SQL})
"""

# End-of-day balance per account number for each day with entries. Undated entries get a sentinel date and sort first.
BALANCE_STEPS_SQL = f"""
SELECT account_number, day, sum(net) OVER (PARTITION BY account_number ORDER BY day) AS ledger_balance
FROM (SELECT account_number, coalesce(day, DATE '0001-01-01') AS day, coalesce(sum(signed_amount), 0) AS net
      FROM ({NUMBERED_ENTRIES_SQL}) WHERE account_number IS NOT NULL GROUP BY ALL)
"""

HISTORICAL_BALANCE_SQL = f"""
WITH steps AS ({BALANCE_STEPS_SQL}),
grid AS (SELECT account_number, unnest((SELECT list(day) FROM ({PERIOD_SQL}))) AS day
         FROM (SELECT DISTINCT account_number FROM steps))
SELECT account_number, day, ledger_balance FROM grid ASOF JOIN steps USING (account_number, day)
"""

AVERAGE_DAILY_BALANCE_SQL = f"""
WITH grid AS (
    SELECT account_number, first_month, unnest((SELECT list(day) FROM ({LONG_PERIOD_SQL}))) AS day
    FROM (SELECT account_number, date_trunc('month', min(day)) AS first_month
          FROM ({NUMBERED_ENTRIES_SQL}) WHERE account_number IS NOT NULL GROUP BY ALL)),
daily AS (
    SELECT account_number, day, coalesce(ledger_balance, 0) AS balance
    FROM grid ASOF LEFT JOIN ({BALANCE_STEPS_SQL}) USING (account_number, day)
    WHERE day >= first_month AND day < DATE '2026-03-01')
SELECT account_number, date_trunc('month', day)::DATE AS month, avg(balance) AS average_balance,
       min(balance) AS lowest_balance, count(*) FILTER (balance < 0) AS overdrawn_days
FROM daily GROUP BY ALL
"""

CASH_POSITION_SQL = f"""
WITH classed AS (
    SELECT day, side, amount, signed_amount,
           unnest([if(account_name ILIKE '%apl%', 'investment', 'operating'), 'all']) AS account_class
    FROM ({NUMBERED_ENTRIES_SQL})),
moved AS (SELECT account_class, day, side, sum(amount) AS amount, sum(signed_amount) AS net
          FROM classed GROUP BY ALL),
grid AS (SELECT day, unnest(['operating', 'investment', 'all']) AS account_class FROM ({LONG_PERIOD_SQL}))
SELECT g.day, g.account_class,
       coalesce(sum(amount) FILTER (m.day = g.day AND side = 'credit'), 0) AS credits,
       coalesce(sum(amount) FILTER (m.day = g.day AND side = 'debit'), 0) AS debits,
       coalesce(sum(net), 0) AS balance
FROM grid g LEFT JOIN moved m ON m.account_class = g.account_class AND coalesce(m.day, DATE '0001-01-01') <= g.day
GROUP BY ALL
"""
