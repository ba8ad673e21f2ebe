WITH @users,
days AS (
    SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_day
    FROM (SELECT DISTINCT snapshot_date FROM user_drops)
),
o AS (
    SELECT next_day AS snapshot_date, user_id, email, country, plan_tier
    FROM snapshots JOIN days USING (snapshot_date) WHERE next_day IS NOT NULL
)
SELECT snapshot_date, user_id,
    CASE WHEN o.email IS NULL THEN 'insert' WHEN n.email IS NULL THEN 'delete' ELSE 'update' END
        AS operation,
    coalesce(n.email, o.email) AS email, coalesce(n.country, o.country) AS country,
    coalesce(n.plan_tier, o.plan_tier) AS plan_tier,
    nullif(concat_ws(',', CASE WHEN o.email <> n.email THEN 'email' END,
        CASE WHEN o.country <> n.country THEN 'country' END,
        CASE WHEN o.plan_tier <> n.plan_tier THEN 'plan_tier' END), '') AS changed_columns
FROM o FULL JOIN snapshots n USING (snapshot_date, user_id)
WHERE operation <> 'update' OR changed_columns IS NOT NULL
