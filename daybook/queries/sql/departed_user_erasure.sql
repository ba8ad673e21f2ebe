WITH recent AS (SELECT DISTINCT snapshot_date FROM user_drops ORDER BY 1 DESC LIMIT 3),
departed AS (
    SELECT user_id FROM user_versions UNION SELECT user_id FROM user_drops
    EXCEPT SELECT user_id FROM user_drops JOIN recent USING (snapshot_date)
),
stored AS (
    SELECT 'play_drops' AS table_name, snapshot_date, user_id FROM play_drops
    UNION ALL SELECT 'user_drops', snapshot_date, user_id FROM user_drops
    UNION ALL SELECT 'user_versions', NULL, user_id FROM user_versions
)
SELECT table_name, snapshot_date, count(*) AS rows_before,
    count(*) - count(d.user_id) AS rows_after, count(DISTINCT d.user_id) AS users_erased
FROM stored s LEFT JOIN departed d ON s.user_id = d.user_id
GROUP BY ALL
