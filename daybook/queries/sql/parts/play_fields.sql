play_id, user_id, content_id, device_id, played_at, created_at, updated_at, ms_played
