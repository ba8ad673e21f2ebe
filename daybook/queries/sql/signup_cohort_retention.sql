WITH @plays, @users, @versions,
accounts AS (
    SELECT user_id, date_trunc('week', min(created_at))::DATE AS cohort_week
    FROM (
        SELECT user_id, created_at FROM versions
        UNION ALL SELECT user_id, created_at FROM extracts WHERE is_valid
    )
    GROUP BY user_id
),
cohorts AS (SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size FROM accounts)
SELECT cohort_week, ((event_date - cohort_week) // 7)::INT AS weeks_since, cohort_size,
    count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
FROM plays JOIN cohorts USING (user_id)
WHERE event_date >= cohort_week
GROUP BY cohort_week, weeks_since, cohort_size
