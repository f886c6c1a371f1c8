"""DuckDB reference SQL for the exact (non-approximate) queries in ``warehouse``."""

from martkit.queries import balance_mart_sql, clients_sql
from martkit.queries import shared_sql as shared

_ENTITIES = {
    "dm_client": "client_rk",
    "rd_deal": "deal_rk",
    "rd_product": "product_rk",
    "dm_dict_currency": "currency_cd",
}
_KEYS = {
    table: f"{entity}, effective_from_date" for table, entity in _ENTITIES.items()
} | {
    "rd_account": "account_rk",
    "rd_account_balance": "account_rk, effective_date",
}
_FOREIGN_KEYS = [
    ("rd_deal", "client_rk", "dm_client"),
    ("rd_deal", "product_rk", "rd_product"),
    ("rd_deal", "account_rk", "rd_account"),
    ("rd_account_balance", "account_rk", "rd_account"),
    ("rd_loan_holiday", "deal_rk", "rd_deal"),
]

NIGHTLY_RUN_REPORT = f"""
WITH source AS {shared.LOAN_MART_AFTER_LOAD}
SELECT (SELECT count(*) FROM ({clients_sql.CLIENT_DUPLICATE_KEYS})) AS duplicate_groups,
       (SELECT count(*) FROM ({clients_sql.CLIENT_CLEANUP_JOB})) AS client_rows,
       (SELECT count(*) FROM {shared.INSERTED_DEALS}) AS deals_added,
       (SELECT count(*) FROM {shared.INSERTED_PRODUCTS}) AS products_added,
       old_loan_rows, loan_missing, {shared.select_load_strategy("loan_missing", "old_loan_rows")} AS strategy,
       if(loan_missing > 0, (SELECT count(*) FROM source), 0) AS loan_rows_written,
       ({balance_mart_sql.BALANCE_MART_MISSING_COUNT}) AS balance_missing,
       (SELECT count(*) FROM ({balance_mart_sql.BALANCE_MART_JOB})) AS balance_rows_written
FROM (SELECT (SELECT count(*) FROM old_loan_mart) AS old_loan_rows, count(*) AS loan_missing
      FROM source ANTI JOIN old_loan_mart USING (deal_rk, effective_from_date))"""

WAREHOUSE_DUPLICATE_KEYS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, ifnull(sum(n), 0)::BIGINT AS total_rows,
       count(*) FILTER (n > 1) AS duplicate_groups, count(*) FILTER (variants > 1) AS conflicting_groups,
       total_rows - count(*) AS surplus_rows, ifnull(max(n), 0) AS largest_group
FROM (SELECT count(*) AS n, count(DISTINCT content) AS variants
      FROM (SELECT COLUMNS(lambda name: name != 'loaded_at') FROM {table}) content GROUP BY {key})"""
    for table, key in _KEYS.items()
)

WAREHOUSE_ORPHAN_KEYS = " UNION ALL ".join(
    f"""
SELECT '{child}' AS table_name, '{column}' AS column_name, {column} AS key_value, count(*) AS row_count
FROM {child} c WHERE NOT EXISTS (FROM {parent} WHERE {column} = c.{column}) GROUP BY {column}"""
    for child, column, parent in _FOREIGN_KEYS
)

VERSION_INTERVAL_AUDIT = " UNION ALL ".join(
    f"""(
WITH v AS (SELECT {entity}::VARCHAR AS entity, effective_from_date AS a, effective_to_date AS b FROM {table}),
edges AS (SELECT DISTINCT entity, unnest([a, b + 1]) AS day FROM v WHERE a <= b),
spans AS (
    SELECT entity, lead(day) OVER (PARTITION BY entity ORDER BY day) - day AS days,
           (SELECT count(*) FROM v WHERE entity = e.entity AND day BETWEEN a AND b) AS depth
    FROM edges e)
FROM (SELECT '{table}' AS table_name, entity, count(*) FILTER ((a <= b) IS NOT TRUE) AS invalid_rows,
          (SELECT ifnull(sum(days), 0) FROM spans WHERE entity = v.entity AND depth > 1)::BIGINT AS overlap_days,
          (SELECT ifnull(sum(days), 0) FROM spans WHERE entity = v.entity AND depth = 0)::BIGINT AS gap_days
      FROM v WHERE entity IS NOT NULL GROUP BY entity)
WHERE invalid_rows + overlap_days + gap_days > 0)"""
    for table, entity in _ENTITIES.items()
)
