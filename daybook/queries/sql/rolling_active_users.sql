WITH @plays,
calendar AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
        AS activity_date
    FROM play_drops
),
active AS (
    SELECT DISTINCT user_id, event_date, min(event_date) OVER (PARTITION BY user_id) AS first_day
    FROM plays
)
SELECT activity_date,
    count(DISTINCT user_id) FILTER (event_date = activity_date) AS active_1d,
    count(DISTINCT user_id) FILTER (event_date > activity_date - 7) AS active_7d,
    count(DISTINCT user_id) AS active_28d,
    count(DISTINCT user_id) FILTER (first_day = activity_date) AS first_time_users
FROM calendar LEFT JOIN active ON event_date BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
