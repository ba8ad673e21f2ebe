WITH @plays,
delivered AS (
    SELECT object ->> '$.play_id' AS play_id, object ->> '$.user_id' AS user_id,
        object ->> '$.content_id' AS content_id, object ->> '$.device_id' AS device_id,
        object ->> '$.played_at' AS played_at, object ->> '$.created_at' AS created_at,
        object ->> '$.updated_at' AS updated_at, object ->> '$.ms_played' AS ms_played,
        if(snapshot_date = (SELECT max(snapshot_date) FROM play_lines), object ->> '$.bitrate', NULL)
            AS bitrate,
        snapshot_date
    FROM play_json
),
typed AS (
    SELECT play_id, user_id, content_id, device_id,
        @as_times,
        CASE WHEN regexp_full_match(COLUMNS('ms_played|bitrate'), '\s*[+-]?[0-9]+\s*')
            THEN TRY_CAST(COLUMNS('ms_played|bitrate') AS BIGINT) END,
        snapshot_date
    FROM delivered
)
SELECT @play_fields, bitrate, played_at::DATE AS event_date, snapshot_date::VARCHAR AS snapshot_date
FROM typed WHERE user_id IS NOT NULL AND ms_played >= 0
QUALIFY row_number() OVER (PARTITION BY snapshot_date, play_id ORDER BY created_at DESC NULLS LAST,
    user_id DESC, content_id DESC NULLS LAST, device_id DESC NULLS LAST, played_at DESC NULLS LAST,
    updated_at DESC NULLS LAST, ms_played DESC, bitrate DESC NULLS LAST) = 1
