WITH RECURSIVE @users, @stored,
offered AS (
    SELECT *, [country, plan_tier] AS tracked FROM typed_users
    WHERE is_valid AND (delivery = 'again'
        OR delivery = 'first' AND snapshot_date NOT IN (SELECT snapshot_date FROM user_redrops))
),
start AS (SELECT * FROM stored WHERE false),
@history
SELECT * FROM history
