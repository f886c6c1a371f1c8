"""DuckDB reference SQL for the exact (non-approximate) queries in ``accounts``."""

from martkit.queries import shared_sql as shared
from martkit.queries.balances_sql import BALANCE_GAP_FILL

_MONTH = f"{shared.month_start('effective_date')} AS month_start"

ACCOUNT_MONTHLY_TURNOVER = f"""
SELECT account_rk, {_MONTH}, count(*) AS days_reported,
       first(account_in_sum ORDER BY effective_date) AS opening_sum,
       sum(greatest(movement, 0))::DECIMAL(28,2) AS inflow,
       sum(greatest(-movement, 0))::DECIMAL(28,2) AS outflow,
       last(account_out_sum ORDER BY effective_date) AS closing_sum,
       (closing_sum - sum(movement) - opening_sum)::DECIMAL(28,2) AS unexplained
FROM {shared.DEDUPLICATED_BALANCES} GROUP BY account_rk, month_start"""

ACCOUNT_AVERAGE_BALANCE = f"""
SELECT account_rk, {_MONTH}, count(*) AS days_held, sum(account_out_sum)::DECIMAL(28,2) AS balance_days,
       min(account_out_sum) AS lowest_balance, balance_days::DOUBLE / days_held AS average_balance
FROM ({BALANCE_GAP_FILL}) GROUP BY account_rk, month_start"""

DEPARTMENT_CURRENCY_POSITION = f"""
SELECT effective_date, currency_cd, if(is_total, NULL, department_rk) AS department_rk, is_total,
       currency_name, count(*) AS accounts, sum(account_in_sum)::DECIMAL(28,2) AS opening_total,
       sum(account_out_sum)::DECIMAL(28,2) AS closing_total
FROM (SELECT *, unnest([false, true]) AS is_total,
             (SELECT ifnull(max(currency_name), '-1') FROM dm_dict_currency WHERE currency_cd = a.currency_cd
              AND b.effective_date BETWEEN effective_from_date AND effective_to_date) AS currency_name
      FROM {shared.DEDUPLICATED_BALANCES} b JOIN {shared.CURRENT_ACCOUNTS} a USING (account_rk))
GROUP BY ALL"""

TOP_ACCOUNTS_BY_DEPARTMENT = f"""
SELECT month_start, department_rk, currency_cd,
       row_number() OVER (peers ORDER BY closing_sum DESC, account_rk) AS place, account_rk, closing_sum,
       closing_sum::DOUBLE / (sum(closing_sum) OVER peers)::DOUBLE AS funds_share
FROM (SELECT account_rk, {_MONTH}, last(account_out_sum ORDER BY effective_date) AS closing_sum
      FROM {shared.DEDUPLICATED_BALANCES} GROUP BY ALL)
JOIN {shared.CURRENT_ACCOUNTS} USING (account_rk) WHERE closing_sum > 0
WINDOW peers AS (PARTITION BY month_start, department_rk, currency_cd) QUALIFY place <= 10"""

OVERDRAFT_EPISODES = f"""
WITH days AS {shared.DEDUPLICATED_BALANCES},
episodes AS (
    SELECT account_rk, min(effective_date) AS start_date, max(effective_date) AS end_date,
           count(*) AS overdrawn_days, min(account_out_sum) AS lowest_balance
    FROM (SELECT *, effective_date - rank() OVER (PARTITION BY account_rk ORDER BY effective_date)::INT AS run
          FROM days WHERE account_out_sum < 0)
    GROUP BY account_rk, run)
SELECT *, EXISTS (FROM days WHERE account_rk = e.account_rk AND effective_date = e.end_date + 1) AS cleared
FROM episodes e"""

BALANCE_MOVEMENT_OUTLIERS = f"""
WITH days AS {shared.DEDUPLICATED_BALANCES}
SELECT d.account_rk, d.effective_date, d.movement::DECIMAL(19,2) AS movement, count(*) AS history_days,
       sum(abs(h.movement))::DOUBLE / count(*) AS usual_movement
FROM days d JOIN days h ON h.account_rk = d.account_rk AND d.effective_date - h.effective_date BETWEEN 1 AND 30
GROUP BY d.account_rk, d.effective_date, d.movement
HAVING count(*) >= 10 AND usual_movement > 0 AND sum(abs(d.movement) - 10 * abs(h.movement)) > 0"""
