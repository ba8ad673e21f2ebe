WITH @plays
SELECT snapshot_date, play_id, user_id, played_at, created_at, ms_played, event_date,
    (snapshot_date - event_date)::INT AS days_late
FROM silver WHERE event_date < snapshot_date
