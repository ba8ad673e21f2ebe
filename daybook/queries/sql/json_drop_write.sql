WITH @plays
SELECT play_id, user_id, content_id, device_id,
    replace(strftime(COLUMNS('_at$'), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', ''),
    ms_played::VARCHAR AS ms_played, snapshot_date::VARCHAR AS snapshot_date
FROM records
