WITH @plays,
flagged AS (
    SELECT device_id, played_at,
        played_at > INTERVAL 30 MINUTE
            + lag(played_at) OVER (PARTITION BY device_id ORDER BY played_at) AS opens
    FROM records WHERE is_valid AND played_at IS NOT NULL AND device_id <> ''
),
numbered AS (
    SELECT *, sum(if(opens, 1, 0)) OVER (PARTITION BY device_id ORDER BY played_at) AS session
    FROM flagged
)
SELECT device_id, min(played_at) AS session_start, max(played_at) AS last_start, count(*) AS records
FROM numbered GROUP BY device_id, session
