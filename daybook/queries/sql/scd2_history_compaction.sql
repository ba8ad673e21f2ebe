WITH @stored,
kept AS (
    SELECT * FROM held
    QUALIFY [country, plan_tier] IS DISTINCT FROM
        lag([country, plan_tier]) OVER (PARTITION BY user_id ORDER BY position)
)
SELECT @user_fields, valid_from, lead(valid_from) OVER in_order AS valid_to,
    lead(valid_from) OVER in_order IS NULL AS is_current
FROM kept
WINDOW in_order AS (PARTITION BY user_id ORDER BY position)
