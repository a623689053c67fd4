"""SQL equivalents of the bank feed queries under the default rules."""

from tieout.queries.ledger_sql import NUMBERED_ENTRIES_SQL, NUMBERS_SQL, PERIOD_SQL

TYPED_LINES_SQL = """
SELECT *, posted_at::DATE AS day,
       CASE lower(rtrim(line_type, ' '))
           WHEN 'saldo disponível' THEN 'balance' WHEN 'tarifas pendentes' THEN 'fee' ELSE 'movement'
       END AS kind
FROM statement_lines
"""

NUMBERED_LINES_SQL = (
    f"SELECT * FROM ({TYPED_LINES_SQL}) JOIN ({NUMBERS_SQL}) USING (account_id)"
)

AVAILABLE_BALANCES_SQL = f"""
SELECT account_id, account_number, day, amount AS bank_balance
FROM ({NUMBERED_LINES_SQL}) WHERE kind = 'balance'
"""

PENDING_FEES_SQL = f"""
SELECT account_id, account_number, day, amount AS fee
FROM ({NUMBERED_LINES_SQL}) WHERE kind = 'fee' AND day >= DATE '2025-12-01'
"""

MANUAL_BANK_BALANCES_SQL = f"""
SELECT account_id, account_number, posted_at::DATE AS day, balance AS bank_balance
FROM manual_balances JOIN ({NUMBERS_SQL}) USING (account_id) WHERE posted_at >= DATE '2025-12-01'
"""


def fee_adjusted_sql(account_predicate: str = "account_id = 178") -> str:
    """Build SQL for statement balances, applying the pending-fee rule to accounts that match the predicate."""
    return f"""
    SELECT account_id, b.account_number, day,
           if(b.bank_balance = 0 AND fee < 0, fee, b.bank_balance) AS bank_balance,
           coalesce(b.bank_balance = 0 AND fee < 0, false) AS fee_applied
    FROM ({AVAILABLE_BALANCES_SQL}) b
    LEFT JOIN (FROM ({PENDING_FEES_SQL}) WHERE {account_predicate}) USING (account_id, day)
    """


def union_feeds_sql(statement_balances_sql: str) -> str:
    """Build SQL that unions the given statement balances with the manually entered balances."""
    return f"""
    SELECT account_id, account_number, day, 'statement' AS feed, bank_balance, fee_applied
    FROM ({statement_balances_sql})
    UNION ALL
    SELECT account_id, account_number, day, 'manual', bank_balance, false FROM ({MANUAL_BANK_BALANCES_SQL})
    """


APPLY_PENDING_FEES_SQL = fee_adjusted_sql()

BANK_BALANCES_SQL = union_feeds_sql(APPLY_PENDING_FEES_SQL)

STATED_BALANCES_SQL = f"""
SELECT * FROM ({BANK_BALANCES_SQL})
WHERE account_number IS NOT NULL AND bank_balance IS NOT NULL AND day IN ({PERIOD_SQL})
"""

LAST_STATEMENT_DATE_SQL = f"""
SELECT account_number, max(day) AS last_statement_date FROM ({NUMBERED_LINES_SQL}) GROUP BY ALL
"""

# Deduplicate to one balance per account ID and posting date, preferring the statement feed, then the latest record.
DAILY_READINGS_SQL = f"""
SELECT *, posted_at::DATE AS posted_on
FROM (SELECT account_id, posted_at, loaded_at, amount AS bank_balance, 'statement' AS feed
      FROM ({TYPED_LINES_SQL}) WHERE kind = 'balance'
      UNION ALL SELECT account_id, posted_at, loaded_at, balance, 'manual' FROM manual_balances)
WHERE account_id IS NOT NULL AND posted_at IS NOT NULL AND bank_balance IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY account_id, posted_on
    ORDER BY feed = 'manual', posted_at DESC, loaded_at DESC NULLS LAST, bank_balance DESC) = 1
"""

BANK_BALANCE_CARRY_FORWARD_SQL = f"""
WITH readings AS ({DAILY_READINGS_SQL}),
grid AS (SELECT account_id, unnest((SELECT list(day) FROM ({PERIOD_SQL}))) AS day
         FROM (SELECT DISTINCT account_id FROM readings))
SELECT g.account_id, day, bank_balance, feed, day - posted_on AS age_days
FROM grid g ASOF JOIN readings r ON g.account_id = r.account_id AND day >= posted_on
"""

FEED_CONFLICTS_SQL = f"""
SELECT account_number, day, min(bank_balance) AS lowest, max(bank_balance) AS highest,
       count(DISTINCT bank_balance) AS distinct_balances,
       CASE WHEN count(DISTINCT feed) > 1 THEN 'between_feeds'
            WHEN count(DISTINCT account_id) > 1 THEN 'between_ids' ELSE 'within_feed' END AS conflict
FROM ({STATED_BALANCES_SQL}) GROUP BY 1, 2 HAVING highest - lowest > 2
"""

STALE_STATEMENT_FEEDS_SQL = f"""
WITH heard AS (
    SELECT account_number, max(day) FILTER (day <= DATE '2026-03-12') AS last_statement_date
    FROM ({NUMBERS_SQL}) LEFT JOIN ({TYPED_LINES_SQL}) USING (account_id)
    WHERE account_number IS NOT NULL GROUP BY ALL),
booked AS (
    SELECT *, day <= DATE '2026-03-12' AND coalesce(day > last_statement_date, true) AS is_since
    FROM heard LEFT JOIN ({NUMBERED_ENTRIES_SQL}) USING (account_number))
SELECT account_number, last_statement_date, DATE '2026-03-12' - last_statement_date AS silent_days,
       count(*) FILTER (is_since) AS entries_since,
       coalesce(sum(signed_amount) FILTER (is_since), 0) AS net_since
FROM booked WHERE coalesce(silent_days > 3, true) GROUP BY ALL
"""

STATEMENT_GAPS_SQL = f"""
WITH days AS (SELECT DISTINCT account_id, day FROM ({TYPED_LINES_SQL})
              WHERE kind = 'balance' AND account_id IS NOT NULL AND day IS NOT NULL),
steps AS (SELECT *, lag(day) OVER (PARTITION BY account_id ORDER BY day) AS previous FROM days),
skipped AS (SELECT account_id, day, unnest(range(previous + 1, day, INTERVAL 1 DAY))::DATE AS missing FROM steps)
SELECT account_id, min(missing) AS first_missing, max(missing) AS last_missing, count(*) AS missing_days
FROM skipped WHERE isodow(missing) <= 5 GROUP BY account_id, day
"""

STATEMENT_CONTINUITY_SQL = f"""
WITH lines AS (SELECT DISTINCT * EXCLUDE (loaded_at) FROM ({TYPED_LINES_SQL})
               WHERE account_id IS NOT NULL AND posted_at IS NOT NULL AND amount IS NOT NULL),
closings AS (SELECT account_id, day, first(amount ORDER BY posted_at DESC, amount DESC) AS closing_balance
             FROM lines WHERE kind = 'balance' GROUP BY ALL),
steps AS (SELECT *, lag(day) OVER w AS previous_day, lag(closing_balance) OVER w AS opening
          FROM closings WINDOW w AS (PARTITION BY account_id ORDER BY day)),
expected AS (
    SELECT s.account_id, s.day, previous_day, closing_balance,
           any_value(opening) + coalesce(sum(m.amount), 0) AS expected_balance
    FROM steps s LEFT JOIN (FROM lines WHERE kind = 'movement') m
      ON m.account_id = s.account_id AND m.day > previous_day AND m.day <= s.day
    GROUP BY ALL)
SELECT *, closing_balance - expected_balance AS discrepancy FROM expected WHERE discrepancy <> 0
"""
