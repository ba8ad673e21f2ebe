WITH @plays, @timed,
flagged AS (
    SELECT *, played_at > INTERVAL 30 MINUTE + max(ended_at) OVER (
        PARTITION BY user_id ORDER BY played_at, play_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opens
    FROM timed
),
numbered AS (
    SELECT *, sum(if(opens, 1, 0)) OVER (PARTITION BY user_id ORDER BY played_at) AS session
    FROM flagged
)
SELECT user_id, min(played_at) AS session_start, max(ended_at) AS session_end,
    count(*) AS plays, sum(ms_played)::BIGINT AS total_ms
FROM numbered GROUP BY user_id, session
