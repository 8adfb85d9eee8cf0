-- Every window of every item, looked up among the runs of the same length in every document.
WITH texts AS (
    SELECT doc_id AS id, text, false AS is_item FROM documents
    UNION ALL
    SELECT item_id, text, true FROM benchmark
),
worded AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
windows AS (
    SELECT DISTINCT id::VARCHAR AS item_id, least(len(words), 13) AS width,
        unnest([array_to_string(words[i : i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))])
            AS run
    FROM worded
    WHERE is_item AND len(words) > 0
),
runs AS (
    SELECT id AS doc_id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)])
            AS run
    FROM worded JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
    WHERE NOT is_item
),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS word
    FROM runs JOIN windows USING (width, run)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS words, list_sort(list(DISTINCT item_id)) AS items
    FROM hit_words
    GROUP BY doc_id
)
SELECT
    id AS doc_id,
    len(worded.words) AS n_words,
    coalesce(hits.words, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.words >= len(worded.words), false) AS contaminated
FROM worded LEFT JOIN hits ON id = hits.doc_id
WHERE NOT is_item
