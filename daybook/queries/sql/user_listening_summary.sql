WITH @plays,
favourites AS (
    SELECT user_id, content_id AS top_content FROM plays WHERE content_id IS NOT NULL
    GROUP BY user_id, content_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, content_id) = 1
),
days AS (
    SELECT DISTINCT user_id, event_date,
        event_date - (dense_rank() OVER (PARTITION BY user_id ORDER BY event_date))::INT AS run
    FROM plays WHERE event_date IS NOT NULL
),
streaks AS (
    SELECT user_id, max(length) AS longest
    FROM (SELECT user_id, count(*) AS length FROM days GROUP BY user_id, run) GROUP BY user_id
)
SELECT user_id, count(*) AS plays, sum(ms_played)::BIGINT AS total_ms,
    count(DISTINCT content_id) AS contents, count(DISTINCT device_id) AS devices, top_content,
    count(DISTINCT event_date) AS active_days, coalesce(longest, 0) AS longest_streak,
    max(played_at) AS last_played
FROM plays LEFT JOIN favourites USING (user_id) LEFT JOIN streaks USING (user_id)
GROUP BY ALL
