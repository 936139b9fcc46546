"""DuckDB reference queries used by the tests, for results that can be expressed in SQL."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT 'doc' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), words AS (
    SELECT side, id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS w FROM texts
), shingles AS (
    SELECT DISTINCT side, id,
           unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, len(w) - 3)]) AS shingle
    FROM words
), items AS (
    SELECT id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE side = 'item'
), held AS (
    SELECT docs.id AS doc_id, count(*) / size AS containment
    FROM shingles docs JOIN items USING (shingle)
    WHERE side = 'doc'
    GROUP BY docs.id, items.id, size
    HAVING 5 * count(*) >= 4 * size
)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
       coalesce(max(containment), 0) AS max_containment
FROM documents LEFT JOIN held USING (doc_id)
GROUP BY doc_id
"""
