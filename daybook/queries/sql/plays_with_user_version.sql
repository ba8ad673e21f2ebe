WITH @plays, @versions
SELECT play_id, user_id, content_id, played_at, ms_played, country, plan_tier, valid_from
FROM plays p @version_in_force
