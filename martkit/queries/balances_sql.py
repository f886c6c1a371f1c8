"""DuckDB reference SQL for the queries in ``balances``."""

from martkit.queries import shared_sql as shared

BALANCE_REPAIR_OPENING = f"SELECT * FROM {shared.OPENINGS_REPAIRED}"

BALANCE_REPAIR_CLOSING = "SELECT * FROM " + shared.repair_balances(
    "(FROM rd_account_balance)", "account_out_sum", "account_in_sum", 1
)

BALANCE_JOB_RESTART = f"SELECT * FROM {shared.OPENINGS_AND_CLOSINGS_REPAIRED}"

_WITH_ORIGINALS = "(SELECT *, account_in_sum AS old_in, account_out_sum AS old_out FROM rd_account_balance)"
_AFTER_OPENING_REPAIR = shared.repair_balances(
    _WITH_ORIGINALS, "account_in_sum", "account_out_sum", -1
)

BALANCE_REPAIR_JOURNAL = f"""
WITH repaired AS {shared.repair_balances(_AFTER_OPENING_REPAIR, "account_out_sum", "account_in_sum", 1)}
SELECT account_rk, effective_date, loaded_at, 'account_in_sum' AS column_name,
       old_in AS old_value, account_in_sum AS new_value
FROM repaired WHERE old_in IS DISTINCT FROM account_in_sum
UNION ALL
SELECT account_rk, effective_date, loaded_at, 'account_out_sum', old_out, account_out_sum
FROM repaired WHERE old_out IS DISTINCT FROM account_out_sum"""

BALANCE_LATEST_UPSERT = """
SELECT * FROM rd_account_balance WHERE account_rk IS NOT NULL AND effective_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_rk, effective_date
                           ORDER BY loaded_at DESC, account_out_sum DESC, account_in_sum DESC) = 1"""

BALANCE_CONTINUITY_BREAKS = """
SELECT b.account_rk, b.effective_date, count(*) AS broken_pairs,
       max(abs(b.account_in_sum::DECIMAL(19,2) - a.account_out_sum))::DECIMAL(19,2) AS largest_difference
FROM rd_account_balance a, rd_account_balance b
WHERE b.account_rk = a.account_rk AND b.effective_date = a.effective_date + 1
  AND b.account_in_sum != a.account_out_sum
GROUP BY ALL"""

BALANCE_CALENDAR_GAPS = f"""
WITH days AS {shared.DEDUPLICATED_BALANCES}
SELECT b.account_rk, a.effective_date + 1 AS gap_start, b.effective_date - 1 AS gap_end,
       b.effective_date - a.effective_date - 1 AS missing_days,
       (b.account_in_sum::DECIMAL(19,2) - a.account_out_sum)::DECIMAL(19,2) AS unexplained_change
FROM days b ASOF JOIN days a ON a.account_rk = b.account_rk AND b.effective_date > a.effective_date
WHERE missing_days > 0"""

BALANCE_GAP_FILL = f"""
WITH days AS {shared.DEDUPLICATED_BALANCES},
calendar AS (
    SELECT account_rk, {shared.explode_date_range("first_day", "last_day")} AS day
    FROM (SELECT account_rk, min(effective_date) AS first_day, max(effective_date) AS last_day
          FROM days GROUP BY ALL))
SELECT c.account_rk, day AS effective_date,
       if(day = d.effective_date, account_in_sum, account_out_sum) AS account_in_sum, account_out_sum,
       day != d.effective_date AS carried
FROM calendar c ASOF JOIN days d ON d.account_rk = c.account_rk AND day >= d.effective_date"""

BALANCE_ROLL_FORWARD = f"""
SELECT account_rk, effective_date, (closing - movement)::DECIMAL(28,2) AS account_in_sum,
       closing::DECIMAL(28,2) AS account_out_sum, (closing - reported)::DECIMAL(28,2) AS adjustment
FROM (SELECT account_rk, effective_date, movement, account_out_sum AS reported,
             first_value(account_in_sum) OVER so_far + sum(movement) OVER so_far AS closing
      FROM (SELECT *, effective_date - rank() OVER (PARTITION BY account_rk ORDER BY effective_date)::INT AS run
            FROM {shared.DEDUPLICATED_BALANCES})
      WINDOW so_far AS (PARTITION BY account_rk, run ORDER BY effective_date))"""

BALANCE_ARRIVAL_LAG = f"""
SELECT effective_date, count(*) AS account_days, count(*) FILTER (lag <= 1) AS final_within_1d,
       count(*) FILTER (lag <= 3) AS final_within_3d, count(*) FILTER (lag <= 7) AS final_within_7d,
       max(lag) AS longest_lag, count(*) FILTER (contradicted) AS restated
FROM (SELECT *, loaded_at::DATE - effective_date AS lag,
             EXISTS (FROM {shared.COMPLETE_BALANCES} WHERE account_rk = d.account_rk
                     AND effective_date = d.effective_date AND account_out_sum != d.account_out_sum) AS contradicted
      FROM {shared.DEDUPLICATED_BALANCES} d)
GROUP BY ALL"""
