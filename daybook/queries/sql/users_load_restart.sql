SELECT 'failed' AS stage, * FROM (
    WITH RECURSIVE @users, @stored,
    offered AS (
        SELECT *, [country, plan_tier] AS tracked FROM typed_users
        WHERE is_valid AND delivery = 'lines'
            AND snapshot_date < (SELECT max(snapshot_date) FROM user_lines)
    ),
    start AS (SELECT * FROM stored WHERE false),
    @history
    SELECT * FROM history
)
UNION ALL
SELECT 'restarted', * FROM (WITH RECURSIVE @history_of_lines SELECT * FROM history)
