WITH @plays, @timed,
used AS (SELECT * FROM timed WHERE ms_played > 0 AND device_id <> ''),
flagged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM used o
        WHERE o.user_id = p.user_id AND o.device_id <> p.device_id
            AND o.played_at <= p.played_at AND p.played_at < o.ended_at) AS clashes
    FROM used p
)
SELECT user_id, event_date, count(*) AS plays, count(*) FILTER (clashes) AS clashing_plays,
    count(DISTINCT device_id) FILTER (clashes) AS clashing_devices
FROM flagged GROUP BY user_id, event_date HAVING clashing_plays > 0
