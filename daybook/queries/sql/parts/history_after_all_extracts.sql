@users, @stored,
offered AS (
    SELECT *, [country, plan_tier] AS tracked FROM extracts
    WHERE is_valid
),
start AS (SELECT * FROM stored),
@history
