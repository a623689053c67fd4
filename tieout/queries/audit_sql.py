"""SQL equivalents of the entry-level audit and account linkage queries."""

from tieout.queries.ledger_sql import (
    NUMBERED_ENTRIES_SQL,
    NUMBERS_SQL,
    SIGNED_ENTRIES_SQL,
)

DOUBLE_POSTED_ENTRIES_SQL = f"""
SELECT entry_id, min(entry_id) OVER (PARTITION BY account_id, posted_at, amount, side) AS original_entry_id,
       account_id, posted_at, amount
FROM ({SIGNED_ENTRIES_SQL}) WHERE account_id IS NOT NULL AND posted_at IS NOT NULL AND amount <> 0
QUALIFY entry_id > original_entry_id
"""

REVERSAL_PAIRS_SQL = f"""
WITH dated AS (FROM ({SIGNED_ENTRIES_SQL}) WHERE account_id IS NOT NULL AND posted_at IS NOT NULL)
SELECT r.entry_id, r.account_id, r.amount, o.entry_id AS original_entry_id, r.day - o.day AS days_open
FROM dated r LEFT JOIN dated o
  ON o.account_id = r.account_id AND o.side = r.side AND o.amount = -r.amount AND o.posted_at <= r.posted_at
WHERE r.amount < 0
QUALIFY row_number() OVER (PARTITION BY r.entry_id ORDER BY o.posted_at DESC, o.entry_id DESC) = 1
"""

UNUSUAL_ENTRIES_SQL = f"""
WITH positive AS (FROM ({SIGNED_ENTRIES_SQL}) WHERE amount > 0),
medians AS (SELECT account_id, side, list_sort(list(amount))[(count(*) + 1) // 2] AS median_amount
            FROM positive GROUP BY 1, 2 HAVING count(*) >= 20),
spreads AS (SELECT account_id, side, median_amount,
                   list_sort(list(abs(amount - median_amount)))[(count(*) + 1) // 2] AS median_deviation
            FROM positive JOIN medians USING (account_id, side) GROUP BY 1, 2, 3)
SELECT entry_id, account_id, side, amount, median_amount, median_deviation::DECIMAL(18, 2) AS median_deviation
FROM positive JOIN spreads USING (account_id, side)
WHERE median_deviation > 0 AND amount - median_amount > 30 * median_deviation::DECIMAL(38, 2)
"""

INTERNAL_TRANSFERS_SQL = f"""
WITH legs AS (FROM ({NUMBERED_ENTRIES_SQL}) WHERE amount > 0
              QUALIFY count(*) OVER (PARTITION BY posted_at, amount) = 2)
SELECT d.entry_id AS debit_entry_id, c.entry_id AS credit_entry_id, d.account_id AS from_account_id,
       c.account_id AS to_account_id, posted_at, amount,
       coalesce(d.account_number = c.account_number, false) AS same_number
FROM legs d JOIN legs c USING (posted_at, amount)
WHERE d.side = 'debit' AND c.side = 'credit' AND d.account_id <> c.account_id
"""

LINKED_ACCOUNT_GROUPS_SQL = f"""
WITH RECURSIVE one_way AS (
    SELECT from_account_id AS a, to_account_id AS b FROM ({INTERNAL_TRANSFERS_SQL})
    UNION SELECT account_id, min(account_id) OVER (PARTITION BY account_number)
          FROM ({NUMBERS_SQL}) WHERE account_number IS NOT NULL),
links AS MATERIALIZED (SELECT a, b FROM one_way UNION SELECT b, a FROM one_way),
reached AS (
    SELECT account_id, account_id AS origin FROM accounts WHERE account_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION SELECT b, origin FROM reached JOIN links ON a = account_id WHERE b > origin)
SELECT account_id, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM reached GROUP BY account_id
"""
