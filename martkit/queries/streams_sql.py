"""DuckDB reference SQL for the final results of ``streams``, independent of micro-batch boundaries."""

from martkit.queries import shared_sql as shared
from martkit.queries.clients_sql import LATEST_CLIENT_ROWS

STREAM_CLIENT_VERSIONS = LATEST_CLIENT_ROWS

STREAM_DEAL_FILE_LOAD = f"SELECT * FROM {shared.INSERTED_DEALS}"

STREAM_LOAN_MART = f"SELECT * FROM {shared.LOAN_MART}"

STREAM_BALANCE_MART = f"SELECT * FROM {shared.balance_mart('(SELECT DISTINCT * FROM rd_account_balance)')}"

STREAM_BALANCE_REPAIR = f"""
WITH days AS {shared.DEDUPLICATED_BALANCES}
SELECT b.account_rk, b.effective_date, ifnull(a.account_out_sum, b.account_in_sum) AS account_in_sum,
       b.account_out_sum, (a.account_out_sum != b.account_in_sum) IS TRUE AS repaired
FROM days b LEFT JOIN days a ON a.account_rk = b.account_rk AND a.effective_date + 1 = b.effective_date"""

STREAM_DAILY_POSITION = f"""
SELECT effective_date, currency_cd, count(closing) AS accounts,
       ifnull(sum(closing), 0)::DECIMAL(28,2) AS closing_total, sum(late)::BIGINT AS late_rows
FROM (SELECT account_rk, effective_date, count(*) FILTER (loaded_at::DATE > effective_date + 3) AS late,
             last(account_out_sum ORDER BY loaded_at, account_out_sum)
                 FILTER (loaded_at::DATE <= effective_date + 3) AS closing
      FROM {shared.COMPLETE_BALANCES} GROUP BY ALL)
JOIN {shared.CURRENT_ACCOUNTS} USING (account_rk) GROUP BY ALL"""
