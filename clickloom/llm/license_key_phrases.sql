-- Where the key phrases of a license scan stand in each document.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
phrases AS (
    SELECT doc_id, place, CASE
        WHEN word = 'cc' AND lead(word) OVER next = 'by' THEN 'cc-by'
        WHEN word = 'general' AND lead(word) OVER next = 'public'
            AND lead(word, 2) OVER next = 'license' THEN 'gpl'
        WHEN word = 'all' AND lead(word) OVER next = 'rights'
            AND lead(word, 2) OVER next = 'reserved' THEN 'reserved' END AS label
    FROM words WINDOW next AS (PARTITION BY doc_id ORDER BY place))
SELECT texts.doc_id, len(texts.words) AS n_words, count(label) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN (FROM phrases WHERE label IS NOT NULL) USING (doc_id)
GROUP BY ALL
