WITH @plays,
ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY play_id ORDER BY created_at DESC NULLS LAST) = 1 AS is_latest
    FROM records WHERE play_id IS NOT NULL
)
SELECT play_id, count(*) AS copies, count(DISTINCT place) AS variants,
    count(DISTINCT snapshot_date) AS drop_days,
    min(snapshot_date) AS first_day, max(snapshot_date) AS last_day,
    CASE WHEN variants = 1 THEN 'identical'
        WHEN count(DISTINCT place) FILTER (is_latest) = 1 THEN 'corrected' ELSE 'tied' END AS kind
FROM ranked GROUP BY play_id HAVING copies > 1
