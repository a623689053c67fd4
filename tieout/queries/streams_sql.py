"""Batch SQL equivalents of the streaming jobs' final output tables under the default rules."""

from tieout.queries.bank_sql import DAILY_READINGS_SQL
from tieout.queries.jobs_sql import ATTEMPTS_SQL
from tieout.queries.ledger_sql import CURRENT_BALANCE_SQL, SIGNED_ENTRIES_SQL
from tieout.queries.matching_sql import BANK_ITEMS_SQL, LEDGER_ITEMS_SQL
from tieout.queries.report_sql import ACCOUNT_REPORT_SQL

STREAM_STATEMENT_INGEST_SQL = """
SELECT account_id, posted_at, line_type, amount, count(*) AS deliveries, min(loaded_at) AS first_loaded_at
FROM statement_lines GROUP BY ALL
"""

STREAM_DAILY_NET_MOVEMENT_SQL = f"""
SELECT account_id, day, sum(signed_amount) AS net_movement, count(*) AS entries,
       count(*) FILTER (recorded_at::DATE > day) AS late_entries
FROM ({SIGNED_ENTRIES_SQL}) GROUP BY 1, 2
"""

STREAM_CURRENT_BALANCE_SQL = CURRENT_BALANCE_SQL

STREAM_LATEST_BANK_BALANCE_SQL = f"""
SELECT account_id, posted_at, bank_balance, feed FROM ({DAILY_READINGS_SQL})
QUALIFY posted_on = max(posted_on) OVER (PARTITION BY account_id)
"""

STREAM_ACCOUNT_REPORT_SQL = ACCOUNT_REPORT_SQL

STREAM_UNCLEARED_ENTRIES_SQL = f"""
SELECT * FROM ({LEDGER_ITEMS_SQL}) e
WHERE day <= DATE '2026-03-09' AND NOT EXISTS (
    FROM ({BANK_ITEMS_SQL}) b
    WHERE b.account_number = e.account_number AND b.amount = e.amount AND b.day BETWEEN e.day AND e.day + 3)
"""

STREAM_JOB_OUTAGES_SQL = f"""
WITH marked AS (
    SELECT *, count(*) FILTER (NOT failed) OVER (
        PARTITION BY job_name ORDER BY logged_at, failed DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_successes
    FROM ({ATTEMPTS_SQL}))
SELECT job_name, min(logged_at) AS started_at, count(*) FILTER (failed) AS failures,
       max(logged_at) FILTER (NOT failed) AS recovered_at
FROM marked GROUP BY job_name, earlier_successes HAVING failures > 0
"""
