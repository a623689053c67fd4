"""Plain SQL equivalents of the line-matching queries under the default rules. These match rows, not counts."""

from tieout.queries.bank_sql import NUMBERED_LINES_SQL
from tieout.queries.ledger_sql import NUMBERED_ENTRIES_SQL, PERIOD_SQL

LEDGER_ITEMS_SQL = f"""
SELECT entry_id, account_number, day, signed_amount AS amount FROM ({NUMBERED_ENTRIES_SQL})
WHERE account_number IS NOT NULL AND signed_amount <> 0 AND day IN ({PERIOD_SQL})
"""

BANK_ITEMS_SQL = f"""
SELECT account_number, day, amount FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM ({NUMBERED_LINES_SQL}))
WHERE kind = 'movement' AND account_number IS NOT NULL AND amount <> 0 AND day IN ({PERIOD_SQL})
"""

ALL_ITEMS_SQL = f"""
SELECT 'ledger' AS side, * FROM ({LEDGER_ITEMS_SQL}) UNION ALL SELECT 'bank', NULL, * FROM ({BANK_ITEMS_SQL})
"""

MATCH_LINES_SAME_DAY_SQL = f"""
SELECT account_number, day, amount, count(*) FILTER (side = 'ledger') AS ledger_items,
       count(*) FILTER (side = 'bank') AS bank_items, least(ledger_items, bank_items) AS matched_items
FROM ({ALL_ITEMS_SQL}) GROUP BY 1, 2, 3
"""

MATCH_LINES_IN_ROUNDS_SQL = f"""
WITH RECURSIVE attempts AS (
    SELECT -1 AS gap, *, false AS paired FROM ({ALL_ITEMS_SQL})
    UNION ALL
    SELECT gap + 1, side, entry_id, account_number, day, amount,
           count(*) OVER (PARTITION BY account_number, amount, meeting_day, turn) = 2
    FROM (SELECT *, if(side = 'ledger', day + gap + 1, day) AS meeting_day,
                 row_number() OVER (PARTITION BY side, account_number, amount, day ORDER BY entry_id) AS turn
          FROM attempts WHERE NOT paired AND gap < 5))
SELECT entry_id, account_number, day, amount, max(day + gap) FILTER (paired) AS bank_day
FROM attempts WHERE side = 'ledger' GROUP BY ALL
"""

OPEN_ITEMS_SQL = f"""
WITH queued AS (SELECT *, row_number() OVER (PARTITION BY side, account_number, amount ORDER BY day) AS turn
                FROM ({ALL_ITEMS_SQL})),
alone AS (FROM queued QUALIFY count(*) OVER (PARTITION BY account_number, amount, turn) = 1)
SELECT account_number, day, amount, side, count(*) AS open_count, DATE '2026-03-12' - day AS age_days
FROM alone GROUP BY ALL
"""
