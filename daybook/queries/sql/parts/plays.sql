play_json AS (
    SELECT snapshot_date, line,
        CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS object
    FROM play_lines
    WHERE regexp_matches(line, '\S')
),
parsed_plays AS (
    SELECT object ->> '$.play_id' AS play_id, object ->> '$.user_id' AS user_id,
        object ->> '$.content_id' AS content_id, object ->> '$.device_id' AS device_id,
        object ->> '$.played_at' AS played_at, object ->> '$.created_at' AS created_at,
        object ->> '$.updated_at' AS updated_at, object ->> '$.ms_played' AS ms_played,
        CASE WHEN object IS NULL THEN line END AS _corrupted, snapshot_date
    FROM play_json
),
play_text AS (
    SELECT * EXCLUDE (source_file), 'first' AS delivery FROM play_drops
    UNION ALL SELECT * EXCLUDE (source_file), 'again' FROM play_redrops
    UNION ALL SELECT * EXCLUDE (_corrupted), 'lines' FROM parsed_plays
),
play_values AS (
    SELECT play_id, user_id, content_id, device_id,
        @as_times,
        CASE WHEN regexp_full_match(ms_played, '\s*[+-]?[0-9]+\s*')
            THEN TRY_CAST(ms_played AS BIGINT) END AS ms_played,
        snapshot_date, delivery
    FROM play_text
),
typed_plays AS (
    SELECT *, played_at::DATE AS event_date,
        (user_id IS NOT NULL AND ms_played >= 0) IS TRUE AS is_valid,
        concat_ws(',', CASE WHEN user_id IS NULL THEN 'user_id' END,
            CASE WHEN ms_played IS NULL OR ms_played < 0 THEN 'ms_played' END) AS failed_rules,
        -- The smaller the place, the better the row.
        dense_rank() OVER (ORDER BY created_at DESC NULLS LAST, user_id DESC NULLS LAST,
            content_id DESC NULLS LAST, device_id DESC NULLS LAST, played_at DESC NULLS LAST,
            updated_at DESC NULLS LAST, ms_played DESC NULLS LAST) AS place
    FROM play_values
),
silver_deliveries AS (
    SELECT * FROM typed_plays WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY delivery, snapshot_date, play_id ORDER BY place) = 1
),
records AS (SELECT * FROM typed_plays WHERE delivery = 'first'),
silver AS (SELECT * FROM silver_deliveries WHERE delivery = 'first'),
plays AS (
    SELECT *, min(snapshot_date) OVER (PARTITION BY play_id) AS first_delivered,
        max(snapshot_date) OVER (PARTITION BY play_id) AS last_delivered
    FROM records WHERE is_valid AND play_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY play_id ORDER BY place) = 1
)
