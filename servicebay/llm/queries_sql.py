"""DuckDB reference implementations of the corpus queries expressible in SQL, used to verify results in tests."""

URL_VERDICTS = """
WITH rules(host, path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

DOCUMENT_LINK_COUNTS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text) AS shingle
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 3, 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS size
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT one, other FROM shared s JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * s.size >= 90 * (a.size + b.size - s.size)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, size AS n_shingles,
       (SELECT min(reached) FROM reach r WHERE r.doc_id = s.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE one = s.doc_id) AS n_links
FROM sizes s
"""

SIMILAR_DOCUMENTS = f"SELECT * EXCLUDE (n_links) FROM ({DOCUMENT_LINK_COUNTS})"
