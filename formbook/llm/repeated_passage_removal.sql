WITH words AS (
    SELECT doc_id, unnest(pieces) AS word, generate_subscripts(pieces, 1) AS word_no
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS pieces FROM documents)
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 50 THEN md5(string_agg(word, ' ') OVER ahead) END AS content
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), repeats AS (
    SELECT *, content IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY content) AS repeated FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY word_no ROWS 49 PRECEDING) AS removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY word_no) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
