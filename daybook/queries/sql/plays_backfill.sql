WITH @plays
SELECT @play_fields, event_date, snapshot_date::VARCHAR AS snapshot_date FROM silver
