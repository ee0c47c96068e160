"""Reference implementations of selected corpus queries in DuckDB SQL, written for readability rather than scale."""

EXACT_COPY_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = max(doc_id) OVER equal AS kept, sha256(lowered) AS text_sha256
FROM (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM documents
)
WINDOW equal AS (PARTITION BY lowered)
"""

REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place
    FROM (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase))
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

NEAR_COPY_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY count(*) OVER ahead = 3 OR place = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
        GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one
    JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.n_shingles + b.n_shingles - shared)
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON one = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""
