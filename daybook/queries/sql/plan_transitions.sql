WITH @stored,
stints AS (
    SELECT * FROM held
    QUALIFY plan_tier IS DISTINCT FROM lag(plan_tier) OVER (PARTITION BY user_id ORDER BY position)
),
moved AS (
    SELECT *, lag(plan_tier) OVER in_order AS from_plan, lag(valid_from) OVER in_order AS since
    FROM stints
    WINDOW in_order AS (PARTITION BY user_id ORDER BY position)
)
SELECT date_trunc('month', valid_from)::DATE AS month_start, from_plan, plan_tier AS to_plan,
    count(*) AS moves, count(DISTINCT user_id) AS movers,
    avg((epoch_us(valid_from) - epoch_us(since)) / 86400e6) AS mean_stay_days
FROM moved WHERE from_plan IS NOT NULL
GROUP BY ALL
