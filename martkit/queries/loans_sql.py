"""DuckDB SQL equivalents of the ``loans`` queries."""

from martkit.queries import shared_sql as shared

_HOLIDAY_DAYS = f"""(
SELECT DISTINCT deal_rk, {shared.explode_date_range("first_day", "last_day")} AS day FROM {shared.HOLIDAY_INTERVALS})"""
_DEBT_AGGREGATES = (
    "count(*) AS deals, ifnull(sum(deal_sum), 0)::DECIMAL(28,2) AS deal_total"
)

HOLIDAY_VALIDATION = """
SELECT * FROM (
    SELECT deal_rk, loan_holiday_type_cd, start AS loan_holiday_start_date, unnest([
        if(deal_rows IS NULL, 'unknown_deal', NULL),
        if(start IS NULL OR planned IS NULL, 'missing_date', NULL),
        if(planned < start OR actual < start, 'finish_before_start', NULL),
        if(planned > last_possible OR actual > last_possible, 'past_last_possible', NULL),
        if(start < began, 'before_deal', NULL),
        if((finished AND actual IS NULL) OR (NOT finished AND actual IS NOT NULL), 'flag_mismatch', NULL)
    ]) AS violation
    FROM rd_loan_holiday h(deal_rk, loan_holiday_type_cd, start, planned, actual, finished, last_possible)
    LEFT JOIN (SELECT deal_rk, count(*) AS deal_rows, min(deal_start_date) AS began
               FROM rd_deal GROUP BY ALL) USING (deal_rk))
WHERE violation IS NOT NULL"""

HOLIDAY_EPISODES = f"""
SELECT *, (SELECT count(DISTINCT (first_day, last_day)) FROM {shared.HOLIDAY_INTERVALS}
           WHERE deal_rk = e.deal_rk AND first_day BETWEEN start_date AND end_date) AS holidays,
       start_date - lag(end_date) OVER (PARTITION BY deal_rk ORDER BY start_date) - 1 AS days_since_previous
FROM (SELECT deal_rk, min(day) AS start_date, max(day) AS end_date, count(*) AS paused_days
      FROM (SELECT *, day - rank() OVER (PARTITION BY deal_rk ORDER BY day)::INT AS run FROM {_HOLIDAY_DAYS})
      GROUP BY deal_rk, run) e"""

HOLIDAY_UPTAKE_BY_PRODUCT = """
SELECT product_rk,
       (SELECT product_name FROM rd_product WHERE product_rk = d.product_rk
        ORDER BY effective_from_date DESC, product_name DESC LIMIT 1) AS product_name,
       count(*) AS deals, count(*) FILTER (taken > 0) AS holiday_deals,
       count(*) FILTER (starts > 1) AS repeat_deals, holiday_deals / deals AS uptake
FROM (SELECT product_rk, d.deal_rk, count(h.deal_rk) AS taken,
             count(DISTINCT loan_holiday_start_date) AS starts
      FROM rd_deal d LEFT JOIN rd_loan_holiday h ON h.deal_rk = d.deal_rk
      WHERE d.deal_rk IS NOT NULL GROUP BY ALL) d
GROUP BY product_rk"""

HOLIDAY_VINTAGE_CURVE = f"""
SELECT cohort_month, months_on_book, count(*) AS cohort_deals,
       count(*) FILTER (age <= months_on_book) AS holiday_deals, holiday_deals / cohort_deals AS uptake
FROM (SELECT {shared.month_start("began")} AS cohort_month,
             unnest(range(date_diff('month', began, DATE '2024-03-01') + 1)) AS months_on_book,
             date_diff('month', began, (SELECT min(loan_holiday_start_date) FROM rd_loan_holiday
                 WHERE deal_rk = d.deal_rk AND loan_holiday_start_date >= began)) AS age
      FROM (SELECT deal_rk, min(deal_start_date) AS began FROM rd_deal WHERE deal_rk IS NOT NULL GROUP BY ALL) d)
GROUP BY cohort_month, months_on_book"""

HOLIDAY_BALANCE_EFFECT = f"""
SELECT deal_rk, start AS loan_holiday_start_date, account_rk,
       count(*) FILTER (effective_date < start) AS days_before,
       count(*) FILTER (effective_date >= start) AS days_after,
       (sum(account_out_sum) FILTER (effective_date < start))::DOUBLE / days_before AS average_before,
       (sum(account_out_sum) FILTER (effective_date >= start))::DOUBLE / days_after AS average_after
FROM (SELECT DISTINCT deal_rk, loan_holiday_start_date AS start, account_rk
      FROM rd_loan_holiday JOIN rd_deal USING (deal_rk)
      WHERE start BETWEEN effective_from_date AND effective_to_date)
JOIN {shared.DEDUPLICATED_BALANCES} USING (account_rk)
WHERE effective_date - start BETWEEN -30 AND 29 GROUP BY deal_rk, start, account_rk"""

HOLIDAY_DAILY_EXPOSURE = f"""
SELECT day AS calendar_date, department_rk, {_DEBT_AGGREGATES}
FROM (FROM {_HOLIDAY_DAYS} JOIN rd_deal USING (deal_rk)
      WHERE day BETWEEN effective_from_date AND effective_to_date
      QUALIFY row_number() OVER (PARTITION BY deal_rk, day
          ORDER BY effective_from_date DESC, deal_sum DESC, department_rk DESC) = 1)
GROUP BY ALL"""


def _month_end_deals(
    start_date: str, end_date: str, valid_to: str = "effective_to_date"
) -> str:
    return f"""(
FROM (SELECT last_day(unnest(generate_series(date_trunc('month', {start_date}), {end_date}, INTERVAL 1 MONTH))) AS month_end)
JOIN rd_deal ON month_end BETWEEN effective_from_date AND {valid_to} WHERE deal_rk IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY deal_rk, month_end
    ORDER BY effective_from_date DESC, deal_sum DESC, department_rk DESC, deal_type_cd DESC) = 1)"""


LOAN_PORTFOLIO_MONTH_END = f"""
SELECT month_end, department_rk, deal_type_cd, {_DEBT_AGGREGATES}
FROM {_month_end_deals("DATE '2021-01-01'", "DATE '2024-03-01'")} GROUP BY ALL"""

_NORMALIZED_END_DATE = (
    "if(effective_to_date >= '2099-12-31', DATE 'infinity', effective_to_date)"
)
_LAST_CHANGE_DATE = f"(SELECT max(greatest(effective_from_date, nullif({_NORMALIZED_END_DATE}, 'infinity') + 1)) FROM rd_deal)"

LOAN_BOOK_MOVEMENT = f"""
WITH book AS (
    SELECT deal_rk, month_end, ifnull(deal_sum, 0)::DECIMAL(19,2) AS owes
    FROM {_month_end_deals("(SELECT min(effective_from_date) FROM rd_deal)", _LAST_CHANGE_DATE, _NORMALIZED_END_DATE)})
SELECT month_end, count(*) - count(owed) AS new_deals, count(*) - count(owes) AS closed_deals,
       sum(if(owed IS NULL, owes, 0))::DECIMAL(28,2) AS new_total,
       sum(if(owes > owed, owes - owed, 0))::DECIMAL(28,2) AS raised_total,
       sum(if(owes < owed, owed - owes, 0))::DECIMAL(28,2) AS repaid_total,
       sum(if(owes IS NULL, owed, 0))::DECIMAL(28,2) AS closed_total,
       (new_total + raised_total - repaid_total - closed_total)::DECIMAL(28,2) AS net_change
FROM book FULL JOIN (SELECT deal_rk, last_day(month_end + 1) AS month_end, owes AS owed FROM book)
    USING (deal_rk, month_end)
WHERE owes IS DISTINCT FROM owed AND month_end <= last_day({_LAST_CHANGE_DATE}) GROUP BY month_end"""

_AS_OF_DATE = "DATE '2024-02-29'"

CLIENT_EXPOSURE = f"""
WITH overdrawn AS (
    SELECT account_rk FROM {shared.DEDUPLICATED_BALANCES} WHERE effective_date <= {_AS_OF_DATE}
    GROUP BY ALL HAVING last(account_out_sum ORDER BY effective_date) < 0),
paused AS (SELECT deal_rk FROM {shared.HOLIDAY_INTERVALS} WHERE {_AS_OF_DATE} BETWEEN first_day AND last_day)
SELECT client_rk,
       (SELECT max(segment_cd) FROM dm_client WHERE client_rk = d.client_rk
        AND {_AS_OF_DATE} BETWEEN effective_from_date AND effective_to_date) AS segment_cd, {_DEBT_AGGREGATES},
       ifnull(sum(deal_sum) FILTER (deal_rk IN (FROM paused)), 0)::DECIMAL(28,2) AS holiday_total,
       count(DISTINCT account_rk) FILTER (account_rk IN (FROM overdrawn)) AS overdrawn_accounts
FROM (FROM rd_deal WHERE deal_rk IS NOT NULL AND {_AS_OF_DATE} BETWEEN effective_from_date AND effective_to_date
      QUALIFY row_number() OVER (PARTITION BY deal_rk
          ORDER BY effective_from_date DESC, deal_sum DESC, client_rk DESC, account_rk DESC) = 1) d
WHERE client_rk IS NOT NULL GROUP BY client_rk"""
