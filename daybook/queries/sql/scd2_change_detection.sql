WITH @users, @versions,
o AS (
    SELECT * FROM versions WHERE is_current
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY valid_from DESC, country DESC, plan_tier DESC, email DESC) = 1
),
n AS (SELECT * FROM snapshots WHERE snapshot_date = (SELECT min(snapshot_date) FROM user_drops))
SELECT user_id,
    CASE WHEN o.valid_from IS NULL THEN 'new'
        WHEN n.effective_at IS NULL THEN 'absent'
        WHEN o.country <> n.country OR o.plan_tier <> n.plan_tier
            THEN if(n.effective_at < o.valid_from, 'stale', 'changed')
        WHEN o.email <> n.email THEN 'untracked'
        ELSE 'unchanged' END AS outcome,
    o.country AS old_country, o.plan_tier AS old_plan_tier,
    n.country AS new_country, n.plan_tier AS new_plan_tier, n.effective_at
FROM o FULL JOIN n USING (user_id)
