user_json AS (
    SELECT snapshot_date, line,
        CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS object
    FROM user_lines
    WHERE regexp_matches(line, '\S')
),
parsed_users AS (
    SELECT object ->> '$.user_id' AS user_id, object ->> '$.email' AS email,
        object ->> '$.country' AS country, object ->> '$.plan_tier' AS plan_tier,
        object ->> '$.created_at' AS created_at, object ->> '$.updated_at' AS updated_at,
        CASE WHEN object IS NULL THEN line END AS _corrupted, snapshot_date
    FROM user_json
),
user_text AS (
    SELECT * EXCLUDE (source_file), 'first' AS delivery FROM user_drops
    UNION ALL SELECT * EXCLUDE (source_file), 'again' FROM user_redrops
    UNION ALL SELECT * EXCLUDE (_corrupted), 'lines' FROM parsed_users
),
user_values AS (
    SELECT user_id, email, country, plan_tier,
        @as_times,
        snapshot_date, delivery
    FROM user_text
),
typed_users AS (
    SELECT *, coalesce(updated_at, created_at) AS effective_at,
        concat_ws(',', CASE WHEN user_id IS NULL THEN 'user_id' END,
            CASE WHEN email IS NULL THEN 'email' END,
            CASE WHEN country IS NULL THEN 'country' END,
            CASE WHEN plan_tier IS NULL THEN 'plan_tier' END,
            CASE WHEN created_at IS NULL THEN 'created_at' END) AS failed_rules,
        failed_rules = '' AS is_valid,
        -- The smaller the place, the better the row.
        dense_rank() OVER (ORDER BY coalesce(updated_at, created_at) DESC NULLS LAST,
            email DESC NULLS LAST, country DESC NULLS LAST, plan_tier DESC NULLS LAST,
            created_at DESC NULLS LAST, updated_at DESC NULLS LAST) AS place
    FROM user_values
),
extracts AS (SELECT * FROM typed_users WHERE delivery = 'first'),
snapshots AS (
    SELECT * FROM extracts WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, user_id ORDER BY place) = 1
)
