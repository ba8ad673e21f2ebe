WITH @plays,
rejected AS (SELECT * FROM typed_plays WHERE NOT is_valid AND @last_play_delivery)
SELECT @play_fields, snapshot_date::VARCHAR AS snapshot_date, failed_rules FROM rejected
