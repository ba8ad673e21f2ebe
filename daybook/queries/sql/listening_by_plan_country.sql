WITH @plays, @versions
SELECT CASE grouping(country, plan_tier)
        WHEN 0 THEN 'both' WHEN 1 THEN 'country' WHEN 2 THEN 'plan' ELSE 'all' END AS level,
    country, plan_tier, count(*) AS plays, sum(ms_played)::BIGINT AS total_ms,
    count(DISTINCT user_id) AS listeners
FROM plays p @version_in_force
GROUP BY CUBE (country, plan_tier)
HAVING count(*) > 0
