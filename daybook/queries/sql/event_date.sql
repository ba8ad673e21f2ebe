WITH @plays
SELECT snapshot_date, play_id, played_at, event_date FROM records
