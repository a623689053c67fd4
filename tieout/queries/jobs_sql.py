"""SQL equivalents of the batch job outputs and monitoring queries under the default rules."""

from tieout.queries.bank_sql import NUMBERED_LINES_SQL
from tieout.queries.differences_sql import DAILY_DIFFERENCES_SQL
from tieout.queries.ledger_sql import NUMBERED_ENTRIES_SQL, NUMBERS_SQL, PERIOD_SQL
from tieout.queries.report_sql import (
    ACCOUNT_REPORT_SQL,
    COMPARE_BALANCES_SQL,
    INDICATOR_SNAPSHOT_SQL,
    OVERDUE_INDICATOR_SQL,
    REPORTABLE_NAMES_SQL,
    indicator_sql,
    lag_sql,
)

MONEY_ROWS_SQL = """
SELECT 'ledger_entries' AS source, account_id, posted_at::DATE AS day, amount AS money, direction
FROM ledger_entries
UNION ALL SELECT 'statement_lines', account_id, posted_at::DATE, amount, 1 FROM statement_lines
UNION ALL SELECT 'manual_balances', account_id, posted_at::DATE, balance, 1 FROM manual_balances
UNION ALL SELECT 'monthly_balances', account_id, period, bank_balance, 1 FROM monthly_balances
"""

READ_SOURCES_SQL = f"""
SELECT source, count(present) AS row_count, count(DISTINCT account_id) AS account_ids,
       min(day) AS first_day, max(day) AS last_day, sum(money) AS money_total
FROM (SELECT unnest(['accounts', 'ledger_entries', 'statement_lines', 'manual_balances', 'monthly_balances'])
             AS source)
LEFT JOIN (SELECT 1 AS present, * FROM ({MONEY_ROWS_SQL})
           UNION ALL SELECT 1, 'accounts', account_id, NULL, NULL, NULL FROM accounts) USING (source)
GROUP BY source
"""

SOURCE_EXTRACT_SQL = READ_SOURCES_SQL

SOURCE_VALIDATION_SQL = f"""
SELECT source,
       CASE WHEN r.account_id IS NULL THEN 'no_account' WHEN n.account_id IS NULL THEN 'unknown_account'
            WHEN coalesce(account_number, '') = '' THEN 'no_number' WHEN day IS NULL THEN 'no_date'
            WHEN money IS NULL THEN 'no_amount' WHEN direction IN (1, -1) THEN 'ok' ELSE 'odd_direction'
       END AS verdict,
       count(*) AS row_count, count(DISTINCT r.account_id) AS account_ids
FROM ({MONEY_ROWS_SQL}) r LEFT JOIN ({NUMBERS_SQL}) n ON n.account_id = r.account_id GROUP BY 1, 2
"""

PUBLICATION_SQL = f"""
SELECT DATE '2026-03-12' AS reference_date,
       (SELECT (count(*), count(*) FILTER (overdue), max(last_reconciled_date),
                count(DISTINCT account_number) FILTER (overdue))
        FROM (SELECT *, never_reconciled OR lag_days > 1 AS overdue FROM ({ACCOUNT_REPORT_SQL}))) AS report,
       (SELECT (count(*), count(*) FILTER (NOT matched), max(day)) FROM ({DAILY_DIFFERENCES_SQL})) AS differences
"""

DASHBOARD_PUBLISH_SQL = f"""
WITH all_entries AS (FROM ledger_entries), all_lines AS (FROM statement_lines), all_typed AS (FROM manual_balances),
publications AS (
    (WITH ledger_entries AS (FROM all_entries WHERE coalesce(recorded_at < '2026-03-06', true)),
          statement_lines AS (FROM all_lines WHERE coalesce(loaded_at < '2026-03-06', true)),
          manual_balances AS (FROM all_typed WHERE coalesce(loaded_at < '2026-03-06', true))
     {PUBLICATION_SQL.replace("2026-03-12", "2026-03-05")})
    UNION ALL {PUBLICATION_SQL})
SELECT reference_date, 'report' AS table_name,
       ['account_name', 'account_number', 'lag_days', 'lag_label', 'last_reconciled_date', 'never_reconciled']
           AS column_names,
       report[1] AS row_count, report[2] AS flagged, report[3] AS last_day
FROM publications
UNION ALL
SELECT reference_date, 'differences',
       ['account_number', 'bank_balance', 'day', 'difference', 'ledger_balance', 'matched'],
       differences[1], differences[2], differences[3]
FROM publications
UNION ALL
SELECT reference_date, 'history',
       ['executed_at', 'overdue_accounts', 'overdue_ratio', 'reference_date', 'total_accounts'],
       count(*) OVER so_far, (sum(report[4]) OVER so_far)::BIGINT, reference_date
FROM publications WINDOW so_far AS (ORDER BY reference_date)
"""

LEDGER_ARCHIVE_SQL = """
SELECT entry_id, account_id, posted_at, direction, amount::DECIMAL(38, 2) AS amount, recorded_at,
       0::BIGINT AS archived_entries
FROM ledger_entries WHERE posted_at IS NULL OR posted_at >= '2025-12-01'
UNION ALL
SELECT NULL, account_id, max(posted_at), 1, sum(if(direction = 1, amount, -amount)), NULL, count(*)
FROM ledger_entries WHERE posted_at < '2025-12-01' GROUP BY account_id
"""

APPEND_SNAPSHOT_SQL = INDICATOR_SNAPSHOT_SQL

DAILY_RECONCILIATION_RUN_SQL = INDICATOR_SNAPSHOT_SQL

RUN_RECONCILIATION_SQL = """
SELECT '2026-03-12 23:30:00 - daily_reconciliation' AS run_key, 'daily_reconciliation' AS job_name,
       DATE '2026-03-12' AS run_date, TIMESTAMP '2026-03-12 23:30:00' AS logged_at,
       'Script bem sucedido' AS status, 'reconciliation@finance.invalid' AS contact,
       NULL::VARCHAR AS log_link, NULL::VARCHAR AS error_message
"""

PREVIOUS_DAY_SNAPSHOT_SQL = f"""
SELECT DATE '2026-03-11' AS reference_date, *, TIMESTAMP '2026-03-11 23:30:00' AS executed_at
FROM ({indicator_sql(lag_sql(COMPARE_BALANCES_SQL, "difference BETWEEN 0 AND 2 AND day <= '2026-03-11'"))})
"""

INDICATOR_HISTORY_APPEND_SQL = f"""
{PREVIOUS_DAY_SNAPSHOT_SQL}
UNION ALL
SELECT DATE '2026-03-12', *, unnest([TIMESTAMP '2026-03-12 23:30:00', TIMESTAMP '2026-03-12 23:45:00'])
FROM ({OVERDUE_INDICATOR_SQL})
"""

INDICATOR_HISTORY_REPLACE_DAY_SQL = f"""
{PREVIOUS_DAY_SNAPSHOT_SQL}
UNION ALL
SELECT DATE '2026-03-12', *, TIMESTAMP '2026-03-12 23:45:00'
FROM ({indicator_sql(lag_sql(COMPARE_BALANCES_SQL, "difference BETWEEN -2 AND 2"))})
"""

# Point-in-time overdue status per reportable account number and day, recomputed from the rows available that day.
PAST_VERDICTS_SQL = f"""
WITH runs AS (SELECT day AS run FROM ({PERIOD_SQL})),
lines AS NOT MATERIALIZED (
    FROM ({NUMBERED_LINES_SQL}) JOIN runs ON coalesce(loaded_at::DATE, DATE '0001-01-01') <= run),
per_id AS (
    SELECT run, account_id, account_number, max(day) AS moved, sum(signed_amount) AS balance
    FROM ({NUMBERED_ENTRIES_SQL}) JOIN runs ON coalesce(recorded_at::DATE, DATE '0001-01-01') <= run
    GROUP BY ALL HAVING moved IS NOT NULL),
per_number AS (
    SELECT run, account_number, sum(balance) AS ledger_balance, min(max(moved)) OVER (PARTITION BY run) AS start
    FROM per_id GROUP BY run, account_number),
ledger AS (
    SELECT *, unnest(generate_series(greatest(start, DATE '2025-12-01'), run, INTERVAL 1 DAY))::DATE AS day
    FROM per_number),
bank AS (
    SELECT run, b.account_number, day, if(b.amount = 0 AND f.amount < 0, f.amount, b.amount) AS bank_balance
    FROM (FROM lines WHERE kind = 'balance') b
    LEFT JOIN (FROM lines WHERE kind = 'fee' AND account_id = 178) f USING (run, account_id, day)
    UNION ALL
    SELECT run, account_number, posted_at::DATE, balance
    FROM manual_balances JOIN ({NUMBERS_SQL}) USING (account_id)
    JOIN runs ON coalesce(loaded_at::DATE, DATE '0001-01-01') <= run),
agreed AS (
    SELECT run, account_number, max(day) AS agreed_on FROM ledger FULL JOIN bank USING (run, account_number, day)
    WHERE day BETWEEN DATE '2025-12-01' AND run
      AND coalesce(bank_balance, 0) - coalesce(ledger_balance, 0) BETWEEN 0 AND 2
    GROUP BY ALL)
SELECT run AS reference_date, account_number, coalesce(stated_on - agreed_on > 1, true) AS overdue
FROM (SELECT run, account_number, max(day) AS stated_on FROM lines GROUP BY ALL)
SEMI JOIN ({REPORTABLE_NAMES_SQL}) USING (account_number) LEFT JOIN agreed USING (run, account_number)
"""

INDICATOR_BACKFILL_SQL = f"""
SELECT day AS reference_date, count(*) FILTER (overdue) AS overdue_accounts, count(overdue) AS total_accounts,
       coalesce(avg(overdue::INT), 0) AS overdue_ratio
FROM ({PERIOD_SQL}) LEFT JOIN ({PAST_VERDICTS_SQL}) v ON v.reference_date = day GROUP BY day
"""

OVERDUE_CHANGES_SQL = f"""
SELECT reference_date, account_number,
       CASE WHEN earlier IS NULL THEN 'entered_overdue' WHEN overdue THEN 'fell_behind' ELSE 'caught_up' END AS change
FROM (SELECT *, lag(overdue) OVER (PARTITION BY account_number ORDER BY reference_date) AS earlier
      FROM ({PAST_VERDICTS_SQL}))
WHERE overdue <> coalesce(earlier, false)
"""

ATTEMPTS_SQL = (
    "SELECT DISTINCT *, status <> 'Script bem sucedido' AS failed FROM run_log"
)

RUN_LOG_HEALTH_SQL = f"""
WITH attempts AS ({ATTEMPTS_SQL}),
due AS (SELECT job_name, unnest(generate_series(min(run_date), DATE '2026-03-11', INTERVAL 1 DAY))::DATE AS day
        FROM attempts GROUP BY job_name),
missed AS (FROM due EXCEPT SELECT job_name, run_date FROM attempts WHERE NOT failed)
SELECT job_name, count(*) AS attempts, count(*) FILTER (failed) AS failures, avg(failed::INT) AS failure_ratio,
       max(logged_at) FILTER (NOT failed) AS last_success_at,
       (SELECT count(*) FROM missed WHERE missed.job_name = a.job_name) AS missed_days
FROM attempts a GROUP BY job_name
"""

RUN_ERROR_SIGNATURES_SQL = f"""
SELECT trim(regexp_replace(regexp_replace(split_part(coalesce(error_message, ''), chr(10), 1),
                                          '[0-9]+', '#', 'g'), ' +', ' ', 'g'), ' ') AS signature,
       count(*) AS failures, count(DISTINCT job_name) AS jobs,
       min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM ({ATTEMPTS_SQL}) WHERE failed GROUP BY 1
"""
