WITH @plays, @users, @both_feeds,
drops AS (SELECT * FROM row_counts WHERE delivery = 'first'),
calendar AS (
    SELECT feed,
        unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
            AS snapshot_date
    FROM drops GROUP BY feed
),
days AS (
    SELECT feed, snapshot_date, coalesce(COLUMNS('_rows$'), 0),
        avg(drops.delivered_rows) OVER (PARTITION BY feed ORDER BY snapshot_date
            ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual_rows
    FROM calendar LEFT JOIN drops USING (feed, snapshot_date)
)
SELECT *, CASE WHEN delivered_rows = 0 THEN 'missing'
    WHEN delivered_rows < usual_rows / 2 THEN 'low'
    WHEN delivered_rows > usual_rows * 1.5 THEN 'high' ELSE 'ok' END AS status
FROM days
