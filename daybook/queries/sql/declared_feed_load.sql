WITH @plays
SELECT user_id, device_id, content_id, played_at, play_id, created_at, ms_played, event_date,
    snapshot_date::VARCHAR AS snapshot_date
FROM records r
WHERE is_valid AND play_id IS NOT NULL AND content_id IS NOT NULL AND played_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY r.snapshot_date, user_id, device_id, content_id, played_at
    ORDER BY created_at DESC NULLS LAST, play_id DESC, ms_played DESC) = 1
