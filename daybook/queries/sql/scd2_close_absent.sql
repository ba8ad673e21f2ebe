WITH @users,
absences AS (
    SELECT user_id, snapshot_date
    FROM (SELECT DISTINCT user_id FROM snapshots), (SELECT DISTINCT snapshot_date FROM user_drops)
    EXCEPT SELECT user_id, snapshot_date FROM user_drops
),
turns AS (
    SELECT * FROM (
        SELECT user_id, snapshot_date, country, plan_tier FROM snapshots
        UNION ALL BY NAME SELECT * FROM absences
    )
    QUALIFY [country, plan_tier] IS DISTINCT FROM
        lag([country, plan_tier]) OVER (PARTITION BY user_id ORDER BY snapshot_date)
)
SELECT user_id, snapshot_date AS known_from, lead(snapshot_date) OVER by_day AS known_to,
    country, plan_tier, lead(if(country IS NULL, 'absence', 'change')) OVER by_day AS closed_by
FROM turns
WINDOW by_day AS (PARTITION BY user_id ORDER BY snapshot_date)
QUALIFY country IS NOT NULL
