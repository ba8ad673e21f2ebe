WITH RECURSIVE split AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                        'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT serial, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT serial, string_agg(word, ' ') OVER (
        PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM numbered
    QUALIFY place <= greatest(n_words - 3, 1)
), sized AS (
    SELECT serial, doc_id, count(shingle) AS n_shingles
    FROM split LEFT JOIN shingles USING (serial)
    GROUP BY ALL
), shared AS (
    SELECT a.serial AS one, b.serial AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS partner
    FROM shared JOIN sized a ON a.serial = one JOIN sized b ON b.serial = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reached AS (
    SELECT doc_id, partner FROM links
    UNION
    SELECT reached.doc_id, links.partner FROM reached JOIN links ON links.doc_id = reached.partner
)
SELECT doc_id, n_shingles, coalesce(min(partner), doc_id) AS component_id,
       doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sized LEFT JOIN reached USING (doc_id)
GROUP BY serial, doc_id, n_shingles
