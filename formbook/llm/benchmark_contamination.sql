WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents)
), ngrams AS (
    SELECT id AS item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[place : place + width - 1], ' ')
                   FOR place IN range(1, len(words) - width + 2)]) AS ngram
    FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT id AS doc_id, unnest(range(1, len(words) - width + 2)) AS first_word,
           unnest([array_to_string(words[place : place + width - 1], ' ')
                   FOR place IN range(1, len(words) - width + 2)]) AS ngram
    FROM texts, (SELECT DISTINCT width FROM ngrams) WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first_word, first_word + width)) AS word_no
          FROM windows JOIN ngrams USING (ngram))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON id = doc_id
WHERE NOT is_item
