SELECT 'before' AS stage, * FROM (
    WITH RECURSIVE @users, @stored,
    offered AS (
        SELECT *, [country, plan_tier] AS tracked FROM extracts
        WHERE is_valid AND snapshot_date <> '2025-10-07'
    ),
    start AS (SELECT * FROM stored WHERE false),
    @history
    SELECT * FROM history
)
UNION ALL
SELECT 'after', * FROM (WITH RECURSIVE @history_of_extracts SELECT * FROM history)
