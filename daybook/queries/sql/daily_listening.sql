WITH @plays
SELECT event_date, count(*) AS plays, sum(ms_played)::BIGINT AS total_ms,
    count(DISTINCT user_id) AS listeners,
    count(*) FILTER (event_date < snapshot_date) AS late_plays
FROM silver GROUP BY event_date
