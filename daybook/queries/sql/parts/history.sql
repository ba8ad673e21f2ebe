-- Needs `offered` (typed rows with a list of `tracked` values) and `start` (rows of `stored`).
daily AS (
    SELECT * FROM offered
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, user_id ORDER BY place) = 1
),
steps AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY snapshot_date NULLS FIRST) AS step
    FROM (
        SELECT user_id, snapshot_date, tracked, effective_at FROM daily
        UNION ALL
        SELECT user_id, NULL, [country, plan_tier], valid_from FROM start WHERE next_from IS NULL
    )
),
walk (user_id, step, snapshot_date, opens, tracked, since) AS (
    SELECT user_id, step, snapshot_date, true, tracked, effective_at FROM steps WHERE step = 1
    UNION ALL
    SELECT s.user_id, s.step, s.snapshot_date,
        s.tracked IS DISTINCT FROM w.tracked AND s.effective_at >= w.since AS accepted,
        if(accepted, s.tracked, w.tracked), if(accepted, s.effective_at, w.since)
    FROM walk w JOIN steps s ON s.user_id = w.user_id AND s.step = w.step + 1
),
chained AS (
    SELECT *, lead(valid_from) OVER (
        PARTITION BY user_id ORDER BY snapshot_date NULLS FIRST, position) AS valid_to
    FROM (
        SELECT @user_fields, valid_from, position, next_from FROM start
        UNION ALL BY NAME
        SELECT @user_fields, effective_at AS valid_from, snapshot_date
        FROM daily JOIN walk USING (user_id, snapshot_date) WHERE opens
    )
),
traced AS (
    SELECT @user_fields, valid_from, valid_to, valid_to IS NULL AS is_current,
        CASE WHEN snapshot_date IS NOT NULL THEN 'opened' WHEN next_from IS NOT NULL THEN 'past'
            WHEN valid_to IS NULL THEN 'carried' ELSE 'closed' END AS action
    FROM chained
),
history AS (SELECT * EXCLUDE (action) FROM traced)
