WITH @plays, @timed,
running AS (SELECT * FROM timed WHERE ms_played > 0),
starts AS (SELECT played_at AS instant, count(*) AS started FROM running GROUP BY ALL),
levels AS (
    SELECT instant, started, count(*) AS level
    FROM starts JOIN running ON played_at <= instant AND instant < ended_at
    GROUP BY ALL
)
SELECT date_trunc('hour', instant) AS hour_start, sum(started)::BIGINT AS started_plays,
    max(level) AS peak_plays, first(instant ORDER BY level DESC, instant) AS peak_at
FROM levels GROUP BY ALL
