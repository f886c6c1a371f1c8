"""DuckDB reference SQL for the ``queries`` that SQL can express, using all-pairs comparisons for clarity."""

import string


def _lower(text: str) -> str:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _shingles(table: str, key: str, words: str, width: int) -> str:
    return f"""(
SELECT DISTINCT {key}, array_to_string(words[first:first + {width - 1}], ' ') AS shingle
FROM (SELECT {key}, words, unnest(range(1, greatest(len(words) - {width - 2}, 2))) AS first
      FROM (SELECT {key}, {words} AS words FROM {table}) WHERE len(words) > 0))"""


_BETWEEN_BLANKS = rf"regexp_extract_all({_lower('text')}, '[^\x20\x09-\x0D]+')"
_BETWEEN_PUNCTUATION = r"regexp_extract_all(lower(text), '[^[:space:][:punct:]]+')"

JACCARD_COMPONENTS = f"""
WITH RECURSIVE shingles AS {_shingles("documents", "doc_id", _BETWEEN_BLANKS, 4)},
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    FROM links UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = d.doc_id) AS n_shingles,
       coalesce((SELECT min(other) FROM reached WHERE doc_id = d.doc_id), doc_id) AS component_id,
       NOT EXISTS (FROM reached WHERE doc_id = d.doc_id AND other < d.doc_id) AS kept
FROM documents d"""

BENCHMARK_CONTAMINATION = f"""
WITH sought AS {_shingles("benchmark", "item_id", _BETWEEN_PUNCTUATION, 5)},
texts AS (SELECT doc_id, ' ' || array_to_string({_BETWEEN_PUNCTUATION}, ' ') || ' ' AS words FROM documents)
SELECT doc_id, item_id, avg(contains(words, ' ' || shingle || ' ')::INT) AS containment FROM texts, sought
GROUP BY ALL HAVING 5 * sum(contains(words, ' ' || shingle || ' ')::INT) >= 4 * count(*)"""

COMMON_LINE_REMOVAL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
keyed AS (
    SELECT *, regexp_replace({_lower("line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key FROM lines),
judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER same >= 3 AND doc_id < max(doc_id) OVER same AS dropped
    FROM keyed WINDOW same AS (PARTITION BY key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""
