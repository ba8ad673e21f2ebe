WITH @plays,
bronze AS (
    SELECT @play_fields, NULL AS _corrupted, snapshot_date FROM play_drops
    UNION SELECT @play_fields, NULL, snapshot_date FROM play_redrops
    UNION SELECT * FROM parsed_plays
),
typed AS (
    SELECT play_id, user_id, content_id, device_id,
        @as_times,
        CASE WHEN regexp_full_match(ms_played, '\s*[+-]?[0-9]+\s*')
            THEN TRY_CAST(ms_played AS BIGINT) END AS ms_played,
        snapshot_date::VARCHAR AS snapshot_date
    FROM bronze
)
SELECT 'quarantine' AS layer, * FROM typed
WHERE (user_id IS NOT NULL AND ms_played >= 0) IS NOT TRUE
UNION ALL
SELECT 'silver', * FROM typed WHERE user_id IS NOT NULL AND ms_played >= 0
QUALIFY row_number() OVER (PARTITION BY snapshot_date, play_id ORDER BY created_at DESC NULLS LAST,
    user_id DESC, content_id DESC NULLS LAST, device_id DESC NULLS LAST, played_at DESC NULLS LAST,
    updated_at DESC NULLS LAST, ms_played DESC) = 1
