"""SQL equivalents of the daily difference queries under the default rules."""

from tieout.queries.bank_sql import STATED_BALANCES_SQL
from tieout.queries.ledger_sql import BALANCE_STEPS_SQL
from tieout.queries.matching_sql import ALL_ITEMS_SQL, OPEN_ITEMS_SQL

DAILY_DIFFERENCES_SQL = f"""
SELECT *, bank_balance - ledger_balance AS difference, difference BETWEEN 0 AND 2 AS matched
FROM (SELECT account_number, day, coalesce(ledger_balance, 0) AS ledger_balance, bank_balance
      FROM ({STATED_BALANCES_SQL}) ASOF LEFT JOIN ({BALANCE_STEPS_SQL}) USING (account_number, day))
QUALIFY row_number() OVER (
    PARTITION BY account_number, day ORDER BY matched DESC, abs(difference), bank_balance DESC) = 1
"""

BREAK_EPISODES_SQL = f"""
WITH marked AS (
    SELECT *, count(*) FILTER (matched) OVER w AS episode, lead(day) OVER w AS next_day
    FROM ({DAILY_DIFFERENCES_SQL}) WINDOW w AS (PARTITION BY account_number ORDER BY day))
SELECT account_number, min(day) AS first_day, max(day) AS last_day, count(*) AS observed_days,
       max(abs(difference)) AS largest_difference, last(next_day ORDER BY day) AS resolved_on
FROM marked WHERE NOT matched GROUP BY account_number, episode
"""

TOP_DIFFERENCES_PER_DAY_SQL = f"""
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY abs(difference) DESC, account_number))::INT AS place,
       account_number, difference, abs(difference) / sum(abs(difference)) OVER (PARTITION BY day) AS day_share
FROM ({DAILY_DIFFERENCES_SQL}) WHERE NOT matched QUALIFY place <= 10
"""

DIFFERENCE_JUMPS_SQL = f"""
SELECT account_number, day, lag(day) OVER w AS previous_day, difference - lag(difference) OVER w AS jump
FROM ({DAILY_DIFFERENCES_SQL}) WINDOW w AS (PARTITION BY account_number ORDER BY day) QUALIFY abs(jump) > 2
"""

DIFFERENCE_CAUSES_SQL = f"""
SELECT j.account_number, j.day, previous_day, jump,
       CASE WHEN bool_or(side = 'bank' AND amount = jump) THEN 'bank_line'
            WHEN bool_or(side = 'ledger' AND amount = -jump) THEN 'ledger_entry'
            WHEN bool_or(side = 'ledger' AND jump + amount + amount = 0) THEN 'wrong_sign'
            WHEN (jump * 100)::HUGEINT % 9 = 0 THEN 'digit_slip' ELSE 'unexplained' END AS cause
FROM ({DIFFERENCE_JUMPS_SQL}) j
LEFT JOIN ({ALL_ITEMS_SQL}) i ON i.account_number = j.account_number AND i.day > previous_day AND i.day <= j.day
GROUP BY 1, 2, 3, 4
"""

OFFSETTING_DIFFERENCES_SQL = f"""
WITH single AS (FROM ({DIFFERENCE_JUMPS_SQL}) QUALIFY count(*) OVER (PARTITION BY day, jump) = 1)
SELECT up.day, up.jump AS amount, up.account_number AS rising_number, down.account_number AS falling_number
FROM single up JOIN single down ON down.day = up.day AND down.jump = -up.jump WHERE up.jump > 0
"""

RECONCILIATION_BRIDGE_SQL = f"""
WITH latest AS (FROM ({DAILY_DIFFERENCES_SQL}) QUALIFY day = max(day) OVER (PARTITION BY account_number))
SELECT l.account_number, l.day, ledger_balance,
       coalesce(sum(amount::DECIMAL(38, 2) * open_count) FILTER (side = 'bank'), 0) AS unbooked,
       coalesce(sum(amount::DECIMAL(38, 2) * open_count) FILTER (side = 'ledger'), 0) AS uncleared,
       bank_balance - (ledger_balance + unbooked - uncleared) AS unexplained, bank_balance
FROM latest l LEFT JOIN ({OPEN_ITEMS_SQL}) o ON o.account_number = l.account_number AND o.day <= l.day
GROUP BY l.account_number, l.day, ledger_balance, bank_balance
"""
