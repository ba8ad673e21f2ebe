WITH @plays
SELECT date_trunc('hour', played_at) AS hour_start,
    count(*) AS plays, sum(ms_played)::BIGINT AS total_ms
FROM plays WHERE played_at IS NOT NULL GROUP BY ALL
