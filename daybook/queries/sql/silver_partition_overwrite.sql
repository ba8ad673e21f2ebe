WITH @plays,
batch AS (SELECT * FROM silver_deliveries WHERE delivery = 'again')
SELECT @play_fields, event_date, snapshot_date::VARCHAR AS snapshot_date
FROM (SELECT * FROM batch UNION ALL SELECT * FROM silver ANTI JOIN batch USING (snapshot_date))
