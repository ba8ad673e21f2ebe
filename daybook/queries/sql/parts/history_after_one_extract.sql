@users, @stored,
offered AS (
    SELECT *, [country, plan_tier] AS tracked FROM extracts
    WHERE is_valid AND snapshot_date = (SELECT min(snapshot_date) FROM user_drops)
),
start AS (SELECT * FROM stored),
@history
