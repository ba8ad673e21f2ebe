@users, @stored,
offered AS (
    SELECT *, [country, plan_tier] AS tracked FROM typed_users
    WHERE is_valid AND delivery = 'lines'
),
start AS (SELECT * FROM stored WHERE false),
@history
