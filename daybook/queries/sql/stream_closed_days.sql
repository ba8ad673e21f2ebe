WITH @plays
SELECT event_date, count(*) AS plays, sum(ms_played)::BIGINT AS total_ms
FROM silver
WHERE snapshot_date - event_date BETWEEN 0 AND 2
    AND event_date + 2 <= (SELECT max(snapshot_date) FROM play_drops)
GROUP BY ALL
