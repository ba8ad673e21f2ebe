WITH @plays
SELECT event_date, content_id, count(*) AS plays, sum(ms_played)::BIGINT AS total_ms
FROM silver_deliveries WHERE @last_play_delivery
GROUP BY ALL
