"""DuckDB SQL equivalents of the ``files`` queries."""

from martkit.queries import shared_sql as shared
from martkit.tables import DEAL, DEAL_FILE

_DEAL_RECORDS = shared.sound_records(DEAL, DEAL_FILE)
_KEYED_DEALS = f"(FROM {_DEAL_RECORDS} WHERE deal_rk IS NOT NULL AND effective_from_date IS NOT NULL)"
_DIFFERING_COLUMNS = ", ".join(
    f"if(bool_and(r.{name} IS DISTINCT FROM w.{name}), '{name}', NULL)"
    for name in DEAL.columns
    if name not in DEAL.key
)

CSV_FILE_CHECK = f"""
WITH {shared.FILE_CHECKS}
SELECT file_id, encoding, status, if(opened, record_count, NULL) AS record_count,
       if(opened, missing_columns, NULL) AS missing_columns,
       if(opened, extra_columns, NULL) AS extra_columns
FROM (SELECT *, status NOT IN ('unknown_name', 'unreadable') AS opened FROM verdicts)"""

CSV_FAULTY_RECORDS = f"""
WITH {shared.FILE_CHECKS}
SELECT faults.* FROM faults JOIN verdicts USING (file_id) WHERE status IN ('ragged', 'bad_value')"""

CSV_REPEATED_DELIVERIES = """
SELECT file_id, file_name, received_at, first_value(file_id) OVER same AS first_file_id,
       first_value(received_at) OVER same AS first_received_at
FROM csv_files WINDOW same AS (PARTITION BY file_name, file_bytes ORDER BY received_at, file_id)
QUALIFY file_id != first_file_id"""

DEAL_CSV_INGEST = f"SELECT * EXCLUDE (turn) FROM {_DEAL_RECORDS}"

DEAL_LOAD_IF_ABSENT = f"SELECT * FROM {shared.DEALS_AFTER_LOAD}"

PRODUCT_LOAD_IF_ABSENT = f"SELECT * FROM {shared.PRODUCTS_AFTER_LOAD}"

DEAL_LOAD_CONFLICTS = f"""
WITH winners AS (
    SELECT *, 'stored' AS lost_to FROM rd_deal
    UNION ALL
    SELECT * EXCLUDE (file_id, record_no), 'delivered' FROM {shared.INSERTED_DEALS})
SELECT file_id, record_no, deal_rk, effective_from_date, lost_to,
       concat_ws(',', {_DIFFERING_COLUMNS}) AS differing_columns
FROM {_KEYED_DEALS} r JOIN winners w USING (deal_rk, effective_from_date)
GROUP BY ALL HAVING differing_columns != ''"""

DEAL_UPSERT = f"""
WITH latest AS (
    SELECT * EXCLUDE (turn, file_id, record_no) FROM {_KEYED_DEALS}
    QUALIFY turn = max(turn) OVER (PARTITION BY deal_rk, effective_from_date))
SELECT * FROM rd_deal ANTI JOIN latest USING (deal_rk, effective_from_date) UNION ALL FROM latest"""

PRODUCT_HISTORY_MERGE = f"""
WITH gained AS (
    SELECT * EXCLUDE (file_id, record_no) FROM {shared.INSERTED_PRODUCTS}
    WHERE product_rk IS NOT NULL AND effective_from_date IS NOT NULL),
history AS (FROM rd_product UNION ALL FROM gained)
SELECT product_rk, product_name, effective_from_date,
       if(superseded IS NULL OR effective_to_date < superseded, effective_to_date, superseded - 1)
           AS effective_to_date
FROM (SELECT *, (SELECT min(effective_from_date) FROM history SEMI JOIN gained USING (product_rk)
                 WHERE product_rk = h.product_rk
                   AND effective_from_date > h.effective_from_date) AS superseded
      FROM history h)"""
