WITH @plays,
judged AS (
    SELECT * REPLACE (nullif(concat_ws(',', CASE WHEN user_id IS NULL THEN 'user_id' END,
        CASE WHEN (ms_played >= if(snapshot_date BETWEEN '2025-09-22' AND '2025-10-05', 30000, 0))
            IS NOT TRUE THEN 'ms_played' END), '') AS failed_rules)
    FROM records
)
SELECT if(failed_rules IS NULL, 'silver', 'quarantine') AS layer, @play_fields,
    snapshot_date::VARCHAR AS snapshot_date, failed_rules
FROM judged
QUALIFY failed_rules IS NOT NULL
    OR row_number() OVER (PARTITION BY snapshot_date, play_id, failed_rules ORDER BY place) = 1
