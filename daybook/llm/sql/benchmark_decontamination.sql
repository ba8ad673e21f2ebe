WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id, item_id, is_item,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                        'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text, false AS is_item FROM documents
          UNION ALL BY NAME
          SELECT item_id::VARCHAR AS item_id, text, true AS is_item FROM benchmark)
), numbered AS (
    SELECT serial, item_id, is_item, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM split
), phrases AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY serial, size ORDER BY place ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING
    ) AS phrase
    FROM numbered
    JOIN (SELECT DISTINCT least(n_words, 10) AS size FROM numbered WHERE is_item) ON size <= n_words
    WHERE NOT is_item OR size = least(n_words, 10)
    QUALIFY place + size - 1 <= n_words
), hits AS (
    SELECT doc.serial, item.item_id, unnest(range(doc.place, doc.place + doc.size)) AS place
    FROM phrases doc JOIN phrases item USING (phrase)
    WHERE item.is_item AND NOT doc.is_item
), counted AS (
    SELECT serial, count(DISTINCT place) AS places, count(DISTINCT item_id) AS items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hits
    GROUP BY serial
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AS contaminated
FROM split LEFT JOIN counted USING (serial)
WHERE NOT is_item
