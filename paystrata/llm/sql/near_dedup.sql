WITH RECURSIVE lowered AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM lowered
), shingles AS (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM numbered
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT one.doc_id AS one, other.doc_id AS other, count(*) AS n_shared
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * n_shared >= 75 * (a.n_shingles + b.n_shingles - n_shared)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
