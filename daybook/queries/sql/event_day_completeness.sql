WITH @plays
SELECT event_date, greatest(first_delivered - event_date, 0)::INT AS days_after, count(*) AS plays,
    (sum(count(*)) OVER (PARTITION BY event_date ORDER BY days_after))::BIGINT AS plays_so_far,
    plays_so_far / sum(count(*)) OVER (PARTITION BY event_date) AS share_so_far
FROM plays WHERE event_date IS NOT NULL
GROUP BY event_date, days_after
