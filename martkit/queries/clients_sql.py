"""DuckDB SQL equivalents of the ``clients`` queries."""

_ATTRIBUTE_COLUMNS = "client_name, document_num, email, segment_cd, client_note"
_COMPARED_COLUMNS = ["effective_to_date", *_ATTRIBUTE_COLUMNS.split(", ")]

CLIENT_DUPLICATE_KEYS = """
SELECT * FROM (SELECT client_rk, effective_from_date, count(*) AS duplicate_count FROM dm_client GROUP BY ALL)
WHERE duplicate_count >= 2"""

CLIENT_CLEANUP_JOB = (
    f"SELECT * FROM dm_client ANTI JOIN ({CLIENT_DUPLICATE_KEYS}) USING (client_rk)"
)

CLIENT_PURGE_RESTORE = f"""
SELECT *, false AS restored FROM ({CLIENT_CLEANUP_JOB})
UNION ALL
SELECT *, true FROM dm_client SEMI JOIN ({CLIENT_DUPLICATE_KEYS}) USING (client_rk)
QUALIFY count(*) OVER (PARTITION BY client_rk, effective_from_date) = 1"""

LATEST_CLIENT_ROWS = f"""
SELECT *, count(*) OVER (PARTITION BY client_rk, effective_from_date) AS rows_seen FROM dm_client
QUALIFY row_number() OVER (PARTITION BY client_rk, effective_from_date
    ORDER BY effective_to_date DESC NULLS FIRST, {_ATTRIBUTE_COLUMNS.replace(",", " DESC,")} DESC) = 1"""

CLIENT_KEEP_LATEST = f"SELECT * EXCLUDE (rows_seen) FROM ({LATEST_CLIENT_ROWS})"

CLIENT_VALIDITY_REPAIR = """
SELECT * REPLACE (coalesce(
    (SELECT min(effective_from_date) - 1 FROM dm_client
     WHERE client_rk = c.client_rk AND effective_from_date > c.effective_from_date),
    effective_to_date) AS effective_to_date)
FROM dm_client c"""

CLIENT_DUPLICATE_CONFLICTS = f"""
SELECT client_rk, effective_from_date, count(DISTINCT content) AS variants,
       CASE WHEN variants = 1 THEN 'copies'
            WHEN count(DISTINCT content) FILTER (lateness = 1) = 1 THEN 'settled'
            ELSE 'ambiguous' END AS kind,
       concat_ws(',', {", ".join(f"if(count(DISTINCT [{c}]) > 1, '{c}', NULL)" for c in _COMPARED_COLUMNS)})
           AS differing_columns
FROM (SELECT *, (effective_to_date, {_ATTRIBUTE_COLUMNS}) AS content,
             rank() OVER (PARTITION BY client_rk, effective_from_date
                          ORDER BY effective_to_date DESC NULLS FIRST) AS lateness
      FROM dm_client)
GROUP BY client_rk, effective_from_date HAVING count(*) > 1"""

CLIENT_PURGE_IMPACT = """
SELECT client_rk, count(*) AS rows_deleted,
       count(*) - count(DISTINCT [effective_from_date]) AS surplus_rows,
       count(*) FILTER (sharing = 1) AS unrepeated_rows,
       (SELECT count(DISTINCT deal_rk) FROM rd_deal WHERE client_rk = c.client_rk) AS deals_orphaned
FROM (SELECT *, count(*) OVER (PARTITION BY client_rk, effective_from_date) AS sharing FROM dm_client) c
WHERE client_rk IS NOT NULL GROUP BY client_rk HAVING max(sharing) > 1"""

CLIENT_HISTORY_COMPACTION = f"""
WITH rows AS (
    SELECT *, dense_rank() OVER (ORDER BY client_rk, {_ATTRIBUTE_COLUMNS}) AS person,
           (client_rk IS NOT NULL AND effective_from_date <= effective_to_date) IS TRUE AS usable
    FROM dm_client),
openers AS (
    SELECT person, effective_from_date AS opened FROM rows r WHERE usable AND NOT EXISTS (
        FROM rows WHERE usable AND person = r.person
        AND r.effective_from_date - 1 BETWEEN effective_from_date AND effective_to_date))
SELECT client_rk, opened AS effective_from_date, max(effective_to_date) AS effective_to_date,
       {_ATTRIBUTE_COLUMNS}, count(*) AS merged_rows
FROM (SELECT *, (SELECT max(opened) FROM openers
                 WHERE person = r.person AND opened <= r.effective_from_date) AS opened
      FROM rows r WHERE usable)
GROUP BY ALL
UNION ALL
SELECT * EXCLUDE (person, usable), 1 FROM rows WHERE NOT usable"""

DEAL_CLIENT_AS_OF = """
SELECT d.deal_rk, d.effective_from_date, d.client_rk, d.deal_sum,
       count(c.client_rk) OVER (PARTITION BY d.n) AS client_versions,
       c.effective_from_date AS client_from_date, c.segment_cd
FROM (SELECT *, row_number() OVER () AS n FROM rd_deal) d
LEFT JOIN dm_client c ON c.client_rk = d.client_rk
     AND d.effective_from_date BETWEEN c.effective_from_date AND c.effective_to_date
QUALIFY row_number() OVER (PARTITION BY d.n
    ORDER BY c.effective_from_date DESC, c.effective_to_date DESC, c.segment_cd DESC) = 1"""

_REACHABILITY_CTES = """
links AS (SELECT DISTINCT a.client_rk, b.client_rk AS other FROM held a JOIN held b USING (token)),
reach(client_rk, member) AS (
    SELECT client_rk, client_rk FROM held
    UNION
    SELECT reach.client_rk, other FROM reach JOIN links ON links.client_rk = member)"""

CONNECTED_BORROWER_GROUPS = f"""
WITH RECURSIVE held AS (
    SELECT DISTINCT client_rk, unnest(['agreement ' || agreement_rk, 'account ' || account_rk]) AS token
    FROM rd_deal WHERE client_rk IS NOT NULL), {_REACHABILITY_CTES}
SELECT client_rk, min(member) AS group_rk, count(*) AS group_size FROM reach GROUP BY client_rk"""

CLIENT_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE held AS (
    SELECT DISTINCT client_rk, translate(
        unnest(['1' || nullif(trim(document_num, ' '), ''), '2' || nullif(trim(email, ' '), '')]),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS token
    FROM dm_client WHERE client_rk IS NOT NULL), {_REACHABILITY_CTES}
SELECT reach.client_rk, first(member ORDER BY effective_from_date, member) AS master_rk,
       count(DISTINCT member) AS cluster_size
FROM reach JOIN dm_client ON dm_client.client_rk = member GROUP BY reach.client_rk"""
