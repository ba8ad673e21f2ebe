WITH @plays
SELECT @play_fields, snapshot_date::VARCHAR AS snapshot_date,
    snapshot_date::VARCHAR AS source_folder
FROM parsed_plays
