"""DuckDB statements that give the same rows as the queries, for documents with unique ids."""

_LOWERCASE_CTE = """
lowered AS (
    SELECT doc_id, translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents)"""

EXACT_DUPLICATE_GROUPS = f"""
WITH {_LOWERCASE_CTE}
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM lowered WINDOW copies AS (PARTITION BY text)"""

NEAR_DUPLICATE_CLASSES = rf"""
WITH RECURSIVE {_LOWERCASE_CTE},
split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM split),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER following_words,
        lead(word, 2) OVER following_words, lead(word, 3) OVER following_words,
        lead(word, 4) OVER following_words) AS shingle
    FROM placed WINDOW following_words AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM lowered LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n_shared
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n_shared >= 80 * (x.n_shingles + y.n_shingles - n_shared)),
reached AS (
    SELECT doc_id, doc_id AS other FROM lowered
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, n_shingles, min(other) AS component_id, count(*) AS component_size,
    doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles"""
