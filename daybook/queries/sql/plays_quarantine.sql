WITH @plays
SELECT @play_fields, snapshot_date::VARCHAR AS snapshot_date, failed_rules
FROM records WHERE NOT is_valid
