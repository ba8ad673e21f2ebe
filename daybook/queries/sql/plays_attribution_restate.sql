WITH @plays,
first_stored AS (
    WITH @versions
    SELECT p.*, country AS original_country, plan_tier AS original_plan_tier
    FROM plays p @version_in_force
),
advanced AS (WITH RECURSIVE @history_after_all_extracts SELECT * FROM history),
versions AS (SELECT * FROM advanced)
SELECT play_id, user_id, content_id, played_at, ms_played, event_date, country, plan_tier,
    original_country, original_plan_tier,
    country IS DISTINCT FROM original_country OR plan_tier IS DISTINCT FROM original_plan_tier
        AS restated
FROM first_stored p @version_in_force
