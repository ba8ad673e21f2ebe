@versions,
stored AS (
    SELECT *, row_number() OVER in_order AS position, lead(valid_from) OVER in_order AS next_from
    FROM versions
    WINDOW in_order AS (PARTITION BY user_id ORDER BY valid_from, valid_to NULLS LAST, email,
        country, plan_tier, created_at, updated_at NULLS LAST, is_current)
),
held AS (SELECT * FROM stored WHERE next_from IS DISTINCT FROM valid_from)
