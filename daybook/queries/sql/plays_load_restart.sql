WITH @plays,
layers AS (
    SELECT 'silver' AS layer, * FROM silver_deliveries WHERE delivery = 'lines'
    UNION ALL SELECT 'quarantine', * FROM typed_plays WHERE NOT is_valid AND delivery = 'lines'
)
SELECT layer, @play_fields, snapshot_date::VARCHAR AS snapshot_date FROM layers
