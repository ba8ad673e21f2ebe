WITH @plays,
audiences AS (
    SELECT *, count(*) OVER (PARTITION BY content_id) AS size
    FROM (SELECT DISTINCT user_id, content_id FROM plays WHERE content_id IS NOT NULL)
),
pairs AS (
    SELECT a.content_id, b.content_id AS similar_id, count(*) AS shared_listeners,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.content_id <> b.content_id
    GROUP BY a.content_id, b.content_id, a.size, b.size HAVING count(*) >= 2
)
SELECT content_id,
    (row_number() OVER (PARTITION BY content_id
        ORDER BY similarity DESC, shared_listeners DESC, similar_id))::INT AS similar_rank,
    similar_id, shared_listeners, similarity
FROM pairs QUALIFY similar_rank <= 10
