"""DuckDB reference SQL for the queries in ``balance_mart``."""

from martkit.queries import shared_sql as shared

_MISSING_FROM_MART = """rd_account_balance JOIN rd_account USING (account_rk)
ANTI JOIN old_balance_mart USING (account_rk, effective_date)"""
_HAS_AMOUNTS = "(account_in_sum IS NOT NULL AND account_out_sum IS NOT NULL)"
_CURRENCY_MATCHES = """FROM dm_dict_currency WHERE currency_cd = a.currency_cd
AND b.effective_date BETWEEN effective_from_date AND effective_to_date"""

BALANCE_MART_JOB = BALANCE_MART_PREVIEW = (
    f"SELECT * FROM {shared.balance_mart(shared.OPENINGS_AND_CLOSINGS_REPAIRED)}"
)

BALANCE_MART_FULL_REFRESH = f"SELECT * FROM {shared.balance_mart('rd_account_balance')}"

BALANCE_MART_INCREMENTAL_REFRESH = f"""
SELECT *, EXISTS (FROM rd_account_balance WHERE loaded_at >= '2024-03-01'
                  AND effective_date IS NOT DISTINCT FROM m.effective_date) AS rewritten
FROM ({BALANCE_MART_FULL_REFRESH}) m"""

BALANCE_MART_CHANGE_SET = f"""
WITH earlier AS {shared.repair_openings_and_closings("(FROM rd_account_balance WHERE loaded_at < '2024-03-01')")},
delivered AS (FROM rd_account_balance WHERE loaded_at >= '2024-03-01'),
later AS {shared.repair_openings_and_closings("(FROM earlier UNION ALL FROM delivered)")}
SELECT * EXCLUDE (sign), sum(sign)::BIGINT AS row_change
FROM (SELECT *, 1 AS sign FROM {shared.balance_mart("later")}
      UNION ALL SELECT *, -1 FROM {shared.balance_mart("earlier")})
GROUP BY ALL HAVING sum(sign) != 0"""

BALANCE_MART_MISSING_KEYS = f"""
SELECT account_rk, effective_date, count(*) AS missing_count,
       count(*) FILTER (NOT {_HAS_AMOUNTS}) AS null_amount_count
FROM {_MISSING_FROM_MART} GROUP BY ALL"""

BALANCE_MART_MISSING_COUNT = (
    f"SELECT count(*) AS missing_count FROM {_MISSING_FROM_MART}"
)

APPROX_MART_COMPLETENESS = """
SELECT b.effective_date, count(DISTINCT b.account_rk) AS source_keys,
       source_keys - count(DISTINCT m.account_rk) AS missing_estimate
FROM rd_account_balance b SEMI JOIN rd_account USING (account_rk)
LEFT JOIN (SELECT DISTINCT account_rk, effective_date FROM old_balance_mart) m
       ON m.account_rk = b.account_rk AND m.effective_date = b.effective_date
WHERE b.effective_date IS NOT NULL GROUP BY b.effective_date"""

BALANCE_MART_RECONCILIATION = f"""
SELECT effective_date, count(*) FILTER (held IS NULL) AS missing_keys,
       count(*) FILTER (due IS NULL) AS orphan_keys,
       count(*) FILTER (due != held) AS changed_keys, count(*) FILTER (due = held) AS equal_keys
FROM (SELECT account_rk, effective_date,
             list_sort(list(DISTINCT concat(account_in_sum, '|', account_out_sum)) FILTER (fresh)) AS due,
             list_sort(list(DISTINCT concat(account_in_sum, '|', account_out_sum)) FILTER (NOT fresh)) AS held
      FROM (SELECT *, true AS fresh FROM rd_account_balance SEMI JOIN rd_account USING (account_rk)
            WHERE {_HAS_AMOUNTS}
            UNION ALL BY NAME SELECT *, false AS fresh FROM old_balance_mart)
      GROUP BY ALL)
GROUP BY effective_date"""

BALANCE_MART_ROW_ACCOUNTING = f"""
WITH complete AS (FROM rd_account_balance WHERE {_HAS_AMOUNTS}),
stages AS (
    SELECT 0 AS stage, effective_date FROM rd_account_balance
    UNION ALL SELECT 1, effective_date FROM complete
    UNION ALL SELECT 2, effective_date FROM complete SEMI JOIN rd_account USING (account_rk)
    UNION ALL SELECT 3, effective_date FROM complete JOIN rd_account USING (account_rk)
    UNION ALL SELECT 4, effective_date FROM ({BALANCE_MART_FULL_REFRESH}))
SELECT {shared.month_start("effective_date")} AS month_start, count(*) FILTER (stage = 0) AS source_rows,
       count(*) FILTER (stage = 0) - count(*) FILTER (stage = 1) AS null_amount_rows,
       count(*) FILTER (stage = 1) - count(*) FILTER (stage = 2) AS unknown_account_rows,
       count(*) FILTER (stage = 3) - count(*) FILTER (stage = 2) AS account_extra_rows,
       count(*) FILTER (stage = 4) - count(*) FILTER (stage = 3) AS currency_extra_rows,
       count(*) FILTER (stage = 4) AS mart_rows
FROM stages GROUP BY ALL"""

CURRENCY_LOOKUP_AUDIT = f"""
SELECT currency_cd, outcome, count(*) AS lookups, count(DISTINCT account_rk) AS accounts,
       min(effective_date) AS first_date, max(effective_date) AS last_date
FROM (SELECT *, CASE WHEN NOT EXISTS (FROM dm_dict_currency WHERE currency_cd = a.currency_cd)
                         THEN 'unknown_code'
                     WHEN (SELECT count(*) {_CURRENCY_MATCHES}) = 0 THEN 'no_version'
                     WHEN (SELECT count(*) {_CURRENCY_MATCHES}) > 1 THEN 'several'
                     WHEN (SELECT count(currency_name) {_CURRENCY_MATCHES}) = 0 THEN 'null_name'
                     ELSE 'ok' END AS outcome
      FROM rd_account_balance b JOIN rd_account a USING (account_rk) WHERE {_HAS_AMOUNTS})
GROUP BY ALL"""

ACCOUNT_CURRENCY_REPAIR = """
SELECT * REPLACE (coalesce(
    (SELECT if(count(DISTINCT currency_cd) = 1, min(currency_cd), NULL) FROM dm_dict_currency
     WHERE ltrim(nullif(trim(currency_cd, ' '), ''), '0') = ltrim(nullif(trim(a.currency_cd, ' '), ''), '0')),
    currency_cd) AS currency_cd)
FROM rd_account a"""
