WITH @plays, @versions
SELECT event_date, plan_tier, count(*) AS plays, sum(ms_played)::BIGINT AS total_ms
FROM silver p @version_in_force
GROUP BY ALL
