"""DuckDB SQL equivalents of the ``loan_mart`` queries."""

from martkit.queries import shared_sql as shared

_KEY = "deal_rk, effective_from_date"

_MISSING_ROWS_NULL_SAFE = f"""(
SELECT * FROM {shared.LOAN_MART} s ANTI JOIN old_loan_mart m ON s.deal_rk IS NOT DISTINCT FROM m.deal_rk
    AND s.effective_from_date IS NOT DISTINCT FROM m.effective_from_date)"""

LOAN_HOLIDAY_MART_JOB = f"""
WITH source AS {shared.LOAN_MART_AFTER_LOAD}
SELECT * FROM source WHERE EXISTS (FROM source ANTI JOIN old_loan_mart USING ({_KEY}))"""

LOAN_JOB_RESTART = f"""
WITH {shared.FILE_CHECKS},
inserted AS (
    SELECT file_id FROM {shared.INSERTED_DEALS} UNION ALL SELECT file_id FROM {shared.INSERTED_PRODUCTS})
SELECT v.file_id, file_name, status = 'ok' AS loaded, count(i.file_id) AS rows_inserted,
       if(loaded, record_count - rows_inserted, 0) AS rows_skipped
FROM verdicts v LEFT JOIN inserted i ON i.file_id = v.file_id WHERE status != 'unknown_name'
GROUP BY v.file_id, file_name, status, record_count"""

LOAN_MART_FULL_REFRESH = f"SELECT * FROM {shared.LOAN_MART}"

LOAN_MART_TOP_UP = (
    f"SELECT * FROM {_MISSING_ROWS_NULL_SAFE} UNION ALL BY NAME FROM old_loan_mart"
)

LOAN_MART_MONTH_REFRESH = f"""
WITH rows AS (
    SELECT 'old' AS side, effective_from_date, deal_sum FROM old_loan_mart
    UNION ALL SELECT 'source', effective_from_date, deal_sum FROM {shared.LOAN_MART}
    UNION ALL SELECT 'absent', effective_from_date, deal_sum FROM {_MISSING_ROWS_NULL_SAFE}),
decided AS (
    SELECT *, {shared.month_start("effective_from_date")} AS month_start,
           count(*) FILTER (side = 'old') OVER (PARTITION BY month_start) AS total_rows,
           count(*) FILTER (side = 'absent') OVER (PARTITION BY month_start) AS missing_count,
           {shared.select_load_strategy("missing_count", "total_rows")} AS strategy,
           (side = 'source') = (strategy IS NOT DISTINCT FROM 'full') AS stays
    FROM rows)
SELECT month_start, total_rows, missing_count, strategy, count(*) FILTER (stays) AS rows_after,
       ifnull(sum(deal_sum) FILTER (stays), 0)::DECIMAL(28,2) AS sum_after
FROM decided GROUP BY ALL"""

LOAN_MART_CHANGE_SET = f"""
SELECT * EXCLUDE (sign), sum(sign)::BIGINT AS row_change
FROM (SELECT *, 1 AS sign FROM {shared.LOAN_MART_AFTER_LOAD} UNION ALL SELECT *, -1 FROM {shared.LOAN_MART})
GROUP BY ALL HAVING row_change != 0"""

LOAN_MART_DATED = "SELECT * FROM " + shared.loan_mart(
    holiday_if="loan_holiday_start_date BETWEEN deal.effective_from_date AND deal.effective_to_date",
    product_if="deal.effective_from_date BETWEEN product.effective_from_date AND product.effective_to_date",
)

LOAN_MART_MISSING_KEYS = f"""
SELECT {_KEY}, count(*) AS missing_count
FROM {shared.LOAN_MART} ANTI JOIN old_loan_mart USING ({_KEY}) GROUP BY ALL"""

LOAN_LOAD_STRATEGY = f"""
SELECT *, {shared.select_load_strategy("missing_count", "total_rows")} AS strategy
FROM (SELECT (SELECT count(*) FROM old_loan_mart) AS total_rows,
             ifnull(sum(missing_count), 0)::BIGINT AS missing_count
      FROM ({LOAN_MART_MISSING_KEYS}))"""

LOAN_MART_RECONCILIATION = f"""
SELECT {_KEY}, CASE WHEN mart_rows = 0 THEN 'missing' WHEN source_rows = 0 THEN 'orphan'
                    WHEN source_values != mart_values THEN 'changed'
                    WHEN source_rows != mart_rows THEN 'row_count' END AS status,
       source_rows, mart_rows
FROM (SELECT {_KEY}, count(*) FILTER (fresh) AS source_rows, count(*) FILTER (NOT fresh) AS mart_rows,
             list_sort(list(DISTINCT concat(effective_to_date, '|', deal_sum)) FILTER (fresh)) AS source_values,
             list_sort(list(DISTINCT concat(effective_to_date, '|', deal_sum)) FILTER (NOT fresh)) AS mart_values
      FROM (SELECT *, true AS fresh FROM {shared.LOAN_MART}
            UNION ALL BY NAME SELECT *, false AS fresh FROM old_loan_mart)
      GROUP BY ALL)
WHERE status IS NOT NULL"""

LOAN_MART_FANOUT = """
SELECT product_rk, count(*) AS deal_rows, sum(factor)::BIGINT AS mart_rows, max(factor) AS max_factor,
       ifnull(sum(deal_sum), 0)::DECIMAL(28,2) AS deal_total,
       ifnull(sum(inflated), 0)::DECIMAL(28,2) AS mart_total
FROM (SELECT n, product_rk, deal_sum, count(*) AS factor, sum(deal_sum) AS inflated
      FROM (SELECT *, row_number() OVER () AS n FROM rd_deal)
      LEFT JOIN rd_loan_holiday USING (deal_rk) LEFT JOIN rd_product USING (product_rk) GROUP BY ALL)
GROUP BY product_rk"""
