WITH @plays, @users
SELECT user_id,
    CASE WHEN user_id IN (SELECT user_id FROM snapshots) THEN 'pending'
        WHEN user_id IN (SELECT user_id FROM user_drops) THEN 'quarantined'
        ELSE 'unknown' END AS cause,
    count(*) AS plays, sum(ms_played)::BIGINT AS total_ms,
    min(played_at) AS first_played, max(played_at) AS last_played
FROM plays ANTI JOIN user_versions USING (user_id)
GROUP BY user_id
