"""Subqueries shared by the DuckDB SQL equivalents of the Spark queries.

This SQL favours readability over performance: it joins individual rows and explodes date ranges where
the Spark plans aggregate.
"""

from martkit.sources.table import Table
from martkit.tables import DAY, DEAL, DEAL_FILE, ID, MONEY, PRODUCT, PRODUCT_FILE, TEXT

COMPLETE_BALANCES = """(
SELECT * FROM rd_account_balance
WHERE account_rk IS NOT NULL AND effective_date IS NOT NULL
  AND account_in_sum IS NOT NULL AND account_out_sum IS NOT NULL)"""

DEDUPLICATED_BALANCES = f"""(
SELECT *, account_out_sum::DECIMAL(19,2) - account_in_sum AS movement FROM {COMPLETE_BALANCES}
QUALIFY row_number() OVER (PARTITION BY account_rk, effective_date
                           ORDER BY loaded_at DESC, account_out_sum DESC, account_in_sum DESC) = 1)"""

CURRENT_ACCOUNTS = """(
SELECT * FROM rd_account
QUALIFY row_number() OVER (PARTITION BY account_rk ORDER BY department_rk DESC, currency_cd DESC) = 1)"""

HOLIDAY_INTERVALS = """(
SELECT deal_rk, loan_holiday_start_date AS first_day,
       coalesce(loan_holiday_fact_finish_date, loan_holiday_finish_date) AS last_day
FROM rd_loan_holiday WHERE deal_rk IS NOT NULL AND first_day <= last_day)"""


def month_start(date_expr: str) -> str:
    return f"date_trunc('month', {date_expr})::DATE"


def explode_date_range(start_date: str, end_date: str) -> str:
    return f"{start_date} + unnest(range({end_date} - {start_date} + 1))::INT"


def select_load_strategy(missing_count: str, total_rows: str) -> str:
    return f"""CASE WHEN 10 * {missing_count} > 3 * ({total_rows} + 1) THEN 'full'
                    WHEN {missing_count} > 0 THEN 'partial' END"""


def repair_balances(
    balances: str, target_col: str, source_col: str, day_offset: int
) -> str:
    """Build a subquery that overwrites ``target_col`` with the account's ``source_col`` at date + ``day_offset``."""
    return f"""(
WITH b AS {balances}
SELECT b.* REPLACE (coalesce(fix, {target_col}) AS {target_col}) FROM b LEFT JOIN (
    SELECT own.account_rk, own.effective_date, max(other.{source_col}) AS fix
    FROM b own, b other
    WHERE other.account_rk = own.account_rk AND other.effective_date = own.effective_date + {day_offset}
      AND other.{source_col} != own.{target_col}
    GROUP BY ALL) USING (account_rk, effective_date))"""


def repair_openings_and_closings(balances: str) -> str:
    return repair_balances(
        repair_balances(balances, "account_in_sum", "account_out_sum", -1),
        "account_out_sum",
        "account_in_sum",
        1,
    )


OPENINGS_REPAIRED = repair_balances(
    "(FROM rd_account_balance)", "account_in_sum", "account_out_sum", -1
)
OPENINGS_AND_CLOSINGS_REPAIRED = repair_openings_and_closings(
    "(FROM rd_account_balance)"
)


def balance_mart(balances: str) -> str:
    return f"""(
SELECT account_rk, ifnull(currency_name, '-1') AS currency_name, department_rk, effective_date,
       account_in_sum, account_out_sum
FROM (SELECT * FROM {balances} JOIN rd_account USING (account_rk)
      WHERE (account_in_sum = account_out_sum) IS NOT NULL) booked
LEFT JOIN dm_dict_currency c ON c.currency_cd = booked.currency_cd
     AND effective_date BETWEEN effective_from_date AND effective_to_date)"""


def loan_mart(
    deals: str = "rd_deal",
    products: str = "rd_product",
    holiday_if: str = "true",
    product_if: str = "true",
) -> str:
    return f"""(
SELECT deal.deal_rk, deal.effective_from_date, deal.effective_to_date, agreement_rk, client_rk,
       department_rk, deal.product_rk, product_name, deal_type_cd, deal_start_date, deal_name,
       deal_num AS deal_number, deal_sum, holiday.* EXCLUDE (deal_rk)
FROM {deals} deal
LEFT JOIN {products} product ON product.product_rk = deal.product_rk AND {product_if}
LEFT JOIN rd_loan_holiday holiday ON holiday.deal_rk = deal.deal_rk AND {holiday_if})"""


_CP1251_HIGH_CHARS = bytes(range(128, 256)).decode("windows-1251", "replace")

DECODED_FILES = rf"""(
SELECT file_id, file_name, received_at, if(utf8 IS NULL, 'Windows-1251', 'utf-8') AS encoding,
       coalesce(regexp_replace(utf8, '^\x{{FEFF}}', ''),
                array_to_string([if(b < 128, chr(b), '{_CP1251_HIGH_CHARS}'[b - 127]) FOR b IN bytes], ''))
           || chr(13) || chr(10) AS text,
       regexp_extract_all(text, '("([^"]|"")*"([^",\n][^,\n]*?)??|([^",\n][^,\n]*?)??)(,|\r?\n)') AS tokens,
       array_to_string(tokens, '') != text OR (utf8 IS NULL AND 152 IN bytes) AS unreadable
FROM (SELECT *, try(decode(file_bytes)) AS utf8,
             [('0x' || h)::INT FOR h IN regexp_extract_all(hex(file_bytes), '..')] AS bytes
      FROM csv_files))"""

CSV_CELLS = rf"""(
WITH tokens AS (
    SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS n
    FROM {DECODED_FILES} WHERE NOT unreadable),
fields AS (
    SELECT file_id, n, suffix(token, chr(10)) AS ends_line,
           regexp_replace(token, '(,|\r?\n)$', '') AS raw
    FROM tokens
    QUALIFY NOT (raw = '' AND ends_line AND lag(ends_line, 1, true) OVER (PARTITION BY file_id ORDER BY n))),
numbered AS (
    SELECT *, (sum(ends_line::INT) OVER (PARTITION BY file_id ORDER BY n) - ends_line::INT)::BIGINT AS record_no
    FROM fields)
SELECT file_id, record_no, row_number() OVER (PARTITION BY file_id, record_no ORDER BY n) AS place,
       count(*) OVER (PARTITION BY file_id, record_no) AS width,
       if(prefix(raw, '"'), replace(raw[2:-2], '""', '"'), raw) AS value
FROM numbered)"""

_SQL_TYPES = {ID: "BIGINT", MONEY: "DECIMAL(18,2)", DAY: "DATE", TEXT: "VARCHAR"}
_REQUIRED_COLUMNS = ", ".join(
    f"('{file_name}', '{column.name}', '{_SQL_TYPES[column.dataType]}')"
    for file_name, table in ((DEAL_FILE, DEAL), (PRODUCT_FILE, PRODUCT))
    for column in table.schema
)

# File validation CTEs; downstream queries select from ``cells``, ``faults`` and ``verdicts``.
FILE_CHECKS = rf"""
required(file_name, name, kind) AS (VALUES {_REQUIRED_COLUMNS}),
all_cells AS {CSV_CELLS},
headers AS (
    SELECT file_id, file_name, value AS name, min(place) AS place, min(width) AS header_width
    FROM all_cells JOIN csv_files USING (file_id) WHERE record_no = 0 GROUP BY ALL),
cells AS (
    SELECT file_id, record_no, name, kind, nullif(value, '') AS value, width != header_width AS ragged
    FROM all_cells JOIN headers USING (file_id, place) LEFT JOIN required USING (file_name, name)
    WHERE record_no > 0),
faults AS (
    SELECT DISTINCT file_id, record_no, '' AS column_name, 'ragged' AS fault, NULL AS raw_value
    FROM cells WHERE ragged
    UNION ALL
    SELECT file_id, record_no, name, 'bad_value', value FROM cells
    WHERE NOT ragged AND value IS NOT NULL AND NOT CASE kind
        WHEN 'BIGINT' THEN regexp_full_match(value, '-?\d+') AND try_cast(value AS BIGINT) IS NOT NULL
        WHEN 'DECIMAL(18,2)' THEN regexp_full_match(value, '-?\d+(\.\d\d?)?')
            AND try_cast(value AS DECIMAL(18,2)) IS NOT NULL
        WHEN 'DATE' THEN regexp_full_match(value, '\d\d\d\d-\d\d-\d\d') AND value > '0001'
            AND try_cast(value AS DATE) IS NOT NULL
        ELSE true END),
verdicts AS (
    SELECT *, CASE WHEN file_name NOT IN (SELECT file_name FROM required) THEN 'unknown_name'
                   WHEN unreadable THEN 'unreadable'
                   WHEN missing_columns != '' THEN 'missing_column'
                   ELSE coalesce(worst_fault, 'ok') END AS status
    FROM (
        SELECT file_id, file_name, received_at, encoding, unreadable,
            (SELECT max(fault) FROM faults WHERE file_id = f.file_id) AS worst_fault,
            (SELECT ifnull(max(record_no), 0) FROM all_cells WHERE file_id = f.file_id) AS record_count,
            (SELECT ifnull(string_agg(name, ',' ORDER BY name), '') FROM required
             WHERE file_name = f.file_name
               AND name NOT IN (SELECT name FROM headers WHERE file_id = f.file_id)) AS missing_columns,
            (SELECT ifnull(string_agg(name, ',' ORDER BY name), '')
             FROM headers ANTI JOIN required USING (file_name, name)
             WHERE file_id = f.file_id) AS extra_columns
        FROM {DECODED_FILES} f))"""


def sound_records(table: Table, file_name: str) -> str:
    """Build a subquery of typed records from valid files, with ``turn`` as the delivery sequence number."""
    typed_columns = ", ".join(
        f"try_cast(max(value) FILTER (name = '{c.name}') AS {_SQL_TYPES[c.dataType]}) AS {c.name}"
        for c in table.schema
    )
    return f"""(
WITH {FILE_CHECKS}
SELECT row_number() OVER (ORDER BY received_at, file_id, record_no) AS turn, file_id, record_no, {typed_columns}
FROM cells JOIN verdicts USING (file_id) WHERE status = 'ok' AND file_name = '{file_name}'
GROUP BY received_at, file_id, record_no)"""


def inserted_records(table: Table, file_name: str) -> str:
    entity_key, valid_from = table.key
    return f"""(
SELECT * EXCLUDE (turn) FROM {sound_records(table, file_name)} ANTI JOIN {table.name} USING ({entity_key}, {valid_from})
QUALIFY {entity_key} IS NULL OR {valid_from} IS NULL OR turn = min(turn) OVER (PARTITION BY {entity_key}, {valid_from}))"""


INSERTED_DEALS = inserted_records(DEAL, DEAL_FILE)
INSERTED_PRODUCTS = inserted_records(PRODUCT, PRODUCT_FILE)
DEALS_AFTER_LOAD = f"(FROM rd_deal UNION ALL SELECT * EXCLUDE (file_id, record_no) FROM {INSERTED_DEALS})"
PRODUCTS_AFTER_LOAD = f"(FROM rd_product UNION ALL SELECT * EXCLUDE (file_id, record_no) FROM {INSERTED_PRODUCTS})"
LOAN_MART = loan_mart()
LOAN_MART_AFTER_LOAD = loan_mart(DEALS_AFTER_LOAD, PRODUCTS_AFTER_LOAD)
