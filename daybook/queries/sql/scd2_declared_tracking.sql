WITH RECURSIVE @users, @stored,
offered AS (
    SELECT *, [email, plan_tier] AS tracked FROM extracts
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
),
start AS (SELECT * FROM stored WHERE false),
@history
SELECT * FROM history
