"""Plain SQL equivalents of the report queries under the default rules.

Unlike the operators, these generate a row for every account number and day, then join to the bank balances.
"""

from tieout.queries.bank_sql import (
    BANK_BALANCES_SQL,
    LAST_STATEMENT_DATE_SQL,
    union_feeds_sql,
    fee_adjusted_sql,
)
from tieout.queries.ledger_sql import (
    CURRENT_BALANCE_SQL,
    HISTORICAL_BALANCE_SQL,
    NUMBERS_SQL,
    PERIOD_SQL,
    SPREAD_CURRENT_BALANCE_SQL,
)

REPORTABLE_NAMES_SQL = f"""
SELECT DISTINCT account_number, account_name FROM ({NUMBERS_SQL})
WHERE account_number IS NOT NULL AND account_name NOT ILIKE '%apl%'
"""


def comparison_sql(ledger_query: str, bank_query: str) -> str:
    """Build SQL that compares daily ledger balances with bank balances."""
    return f"""
    SELECT account_number, day, ledger_balance, bank_balance,
           coalesce(bank_balance, 0) - coalesce(ledger_balance, 0) AS difference
    FROM ({ledger_query}) FULL JOIN (FROM ({bank_query}) WHERE day IN ({PERIOD_SQL})) USING (account_number, day)
    """


def lag_sql(
    comparison_query: str, match_condition: str = "difference BETWEEN 0 AND 2"
) -> str:
    """Build SQL for each account number's reconciliation lag from a comparison query and a match condition."""
    return f"""
    SELECT account_number, last_statement_date, last_reconciled_date,
           if(last_reconciled_date = last_statement_date + 1, 0, last_statement_date - last_reconciled_date)
               AS lag_days,
           lag_days IS NULL AS never_reconciled
    FROM ({LAST_STATEMENT_DATE_SQL})
    LEFT JOIN (SELECT account_number, max(day) FILTER ({match_condition}) AS last_reconciled_date
               FROM ({comparison_query}) GROUP BY ALL) USING (account_number)
    """


def reportable_lag_sql(lag_query: str) -> str:
    """Build SQL that filters a lag query to reportable account numbers and adds an overdue flag."""
    return f"""
    SELECT *, coalesce(lag_days > 1, true) AS overdue
    FROM ({lag_query}) SEMI JOIN ({REPORTABLE_NAMES_SQL}) USING (account_number)
    """


def account_report_sql(lag_query: str) -> str:
    """Build SQL for the account report from a lag query."""
    return f"""
    SELECT account_number, account_name, last_reconciled_date, lag_days, never_reconciled,
           coalesce(lag_days::VARCHAR, 'mais que 3 meses.') AS lag_label
    FROM ({lag_query}) JOIN ({REPORTABLE_NAMES_SQL}) USING (account_number)
    """


def indicator_sql(lag_query: str) -> str:
    """Build SQL for the overdue indicator from a lag query."""
    return f"""
    SELECT count(*) FILTER (overdue) AS overdue_accounts, count(*) AS total_accounts,
           coalesce(avg(overdue::INT), 0) AS overdue_ratio
    FROM ({reportable_lag_sql(lag_query)})
    """


COMPARE_BALANCES_SQL = comparison_sql(SPREAD_CURRENT_BALANCE_SQL, BANK_BALANCES_SQL)

CLASSIFY_STATUS_SQL = f"""
SELECT account_number, day, difference,
       if(difference <= 1, 'Corretamente conciliada com o banco', 'Conciliações pendentes') AS status,
       CASE WHEN difference < -1 THEN 'ledger_above_bank' WHEN difference > 1 THEN 'pending'
            ELSE 'reconciled' END AS three_way_status,
       difference BETWEEN 0 AND 2 AS matched
FROM ({COMPARE_BALANCES_SQL})
"""

MATCHED_DAYS_SQL = (
    f"SELECT * FROM ({COMPARE_BALANCES_SQL}) WHERE difference BETWEEN 0 AND 2"
)

LAST_RECONCILED_DATE_SQL = f"""
SELECT account_number, max(day) AS last_reconciled_date FROM ({MATCHED_DAYS_SQL}) GROUP BY ALL
"""

RECONCILIATION_LAG_SQL = lag_sql(COMPARE_BALANCES_SQL)

HISTORICAL_LAG_SQL = lag_sql(comparison_sql(HISTORICAL_BALANCE_SQL, BANK_BALANCES_SQL))

LAG_WITH_ALL_FEES_SQL = lag_sql(
    comparison_sql(
        SPREAD_CURRENT_BALANCE_SQL, union_feeds_sql(fee_adjusted_sql("true"))
    )
)

REPORTED_LAG_SQL = reportable_lag_sql(RECONCILIATION_LAG_SQL)

LABEL_LAG_SQL = f"""
SELECT *, coalesce(lag_days::VARCHAR, 'mais que 3 meses.') AS lag_label FROM ({RECONCILIATION_LAG_SQL})
"""

ACCOUNT_REPORT_SQL = account_report_sql(RECONCILIATION_LAG_SQL)

HISTORICAL_ACCOUNT_REPORT_SQL = account_report_sql(HISTORICAL_LAG_SQL)

PARSE_LAG_LABEL_SQL = ACCOUNT_REPORT_SQL

OVERDUE_ACCOUNTS_SQL = (
    f"SELECT * FROM ({ACCOUNT_REPORT_SQL}) WHERE lag_days > 1 OR never_reconciled"
)

OVERDUE_INDICATOR_SQL = indicator_sql(RECONCILIATION_LAG_SQL)

INDICATOR_SNAPSHOT_SQL = f"""
SELECT DATE '2026-03-12' AS reference_date, *, TIMESTAMP '2026-03-12 23:30:00' AS executed_at
FROM ({OVERDUE_INDICATOR_SQL})
"""

OVERDUE_AGING_SQL = f"""
WITH aged AS (
    SELECT account_number, ledger_balance,
           CASE WHEN lag_days IS NULL THEN 'never' WHEN lag_days > 30 THEN 'over_30'
                WHEN lag_days > 7 THEN '8-30' WHEN lag_days > 1 THEN '2-7' ELSE 'current' END AS band
    FROM ({REPORTED_LAG_SQL}) LEFT JOIN ({CURRENT_BALANCE_SQL}) USING (account_number))
SELECT band, count(account_number) AS account_count,
       coalesce(count(account_number) / nullif((SELECT count(*) FROM aged), 0), 0) AS account_share,
       coalesce(sum(ledger_balance), 0) AS ledger_total
FROM (SELECT unnest(['current', '2-7', '8-30', 'over_30', 'never']) AS band) LEFT JOIN aged USING (band)
GROUP BY band
"""

TOLERANCE_SWEEP_SQL = f"""
WITH lows AS (SELECT unnest([0, -2, -100])::DECIMAL(18, 2) AS match_low),
bands AS (SELECT *, unnest([0, 1, 2, 100])::DECIMAL(18, 2) AS match_high FROM lows),
grid AS (SELECT *, unnest([0, 1, 3, 7]) AS grace_days FROM bands),
reported AS ({REPORTED_LAG_SQL}),
lags AS (
    SELECT match_low, match_high, account_number, min(last_statement_date - day) AS lag_days
    FROM ({COMPARE_BALANCES_SQL}) JOIN reported USING (account_number)
    JOIN bands ON difference BETWEEN match_low AND match_high GROUP BY ALL),
counts AS (
    SELECT match_low, match_high, grace_days, count(*) FILTER (lag_days <= grace_days) AS on_time,
           (SELECT count(*) FROM reported) AS total_accounts
    FROM grid LEFT JOIN lags USING (match_low, match_high) GROUP BY 1, 2, 3)
SELECT match_low, match_high, grace_days, total_accounts - on_time AS overdue_accounts, total_accounts,
       coalesce(overdue_accounts / nullif(total_accounts, 0), 0) AS overdue_ratio
FROM counts
"""

LEDGER_MODE_DISAGREEMENT_SQL = f"""
SELECT account_number, c.last_reconciled_date AS current_mode_date, h.last_reconciled_date AS historical_mode_date,
       c.overdue AS current_mode_overdue, h.overdue AS historical_mode_overdue
FROM ({REPORTED_LAG_SQL}) c JOIN ({reportable_lag_sql(HISTORICAL_LAG_SQL)}) h USING (account_number)
WHERE current_mode_date IS DISTINCT FROM historical_mode_date
"""

MATCHES_WITHOUT_EVIDENCE_SQL = f"""
WITH compared AS (
    SELECT *, difference BETWEEN 0 AND 2 AND bank_balance IS NOT NULL AND ledger_balance IS NOT NULL AS evidence
    FROM ({COMPARE_BALANCES_SQL}))
SELECT account_number, last_reconciled_date, lag_days,
       if(count(ledger_balance) FILTER (day = last_reconciled_date) = 0, 'ledger', 'bank') AS missing_side,
       max(day) FILTER (evidence) AS last_evidence_date
FROM ({REPORTED_LAG_SQL}) JOIN compared USING (account_number)
WHERE last_reconciled_date IS NOT NULL
GROUP BY 1, 2, 3 HAVING NOT bool_or(evidence AND day = last_reconciled_date)
"""

PENDING_FEE_RULE_IMPACT_SQL = f"""
SELECT account_number, a.last_reconciled_date, a.lag_days,
       b.last_reconciled_date AS new_reconciled_date, b.lag_days AS new_lag_days
FROM ({REPORTED_LAG_SQL}) a JOIN ({LAG_WITH_ALL_FEES_SQL}) b USING (account_number)
WHERE a.last_reconciled_date IS DISTINCT FROM b.last_reconciled_date
"""
