WITH @plays,
layers AS (
    SELECT 'silver' AS layer, * FROM silver_deliveries WHERE @last_play_delivery
    UNION ALL SELECT 'quarantine', * FROM typed_plays WHERE NOT is_valid AND @last_play_delivery
)
SELECT layer, @play_fields, snapshot_date::VARCHAR AS snapshot_date FROM layers
