WITH @plays, @versions,
counts AS (
    SELECT date_trunc('week', played_at)::DATE AS week_start, country, content_id,
        count(DISTINCT user_id) AS listeners, count(*) AS plays
    FROM plays p @version_in_force
    WHERE country IS NOT NULL AND content_id IS NOT NULL
    GROUP BY ALL
),
charts AS (
    SELECT *, row_number() OVER (
        PARTITION BY week_start, country ORDER BY listeners DESC, plays DESC, content_id) AS place
    FROM counts QUALIFY place <= 10
)
SELECT c.week_start, c.country, c.place::INT AS chart_rank, c.content_id, c.listeners, c.plays,
    o.place::INT AS previous_rank
FROM charts c LEFT JOIN charts o
    ON o.week_start = c.week_start - 7 AND o.country = c.country AND o.content_id = c.content_id
