SELECT * REPLACE (snapshot_date::VARCHAR AS snapshot_date)
FROM (
    SELECT * FROM user_drops ANTI JOIN user_redrops USING (snapshot_date)
    UNION ALL SELECT * FROM user_redrops
)
