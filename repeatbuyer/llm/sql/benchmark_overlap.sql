-- Every window of every benchmark item, held against every place in every document.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, id, is_item,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, text, false AS is_item FROM documents
          UNION ALL SELECT item_id, text, true FROM benchmark)
),
windows AS (
    SELECT id::VARCHAR AS item_id, least(len(words), 13) AS width,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM texts WHERE is_item AND len(words) > 0
),
places AS (
    SELECT number, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM texts JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
    WHERE NOT is_item
),
hits AS (
    SELECT number, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)
           FILTER (item_id IS NOT NULL)) AS item_ids
    FROM (SELECT number, item_id, unnest(range(start, start + width)) AS word
          FROM places JOIN windows USING (passage))
    GROUP BY number
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (number)
WHERE NOT is_item
