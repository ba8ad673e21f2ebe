WITH @plays,
judged AS (
    SELECT snapshot_date, delivery AS name, if(delivery = 'first', 1, 2) AS number,
        count(*) AS delivered_rows, count(*) FILTER (NOT is_valid) AS rejected_rows,
        if(10 * rejected_rows > delivered_rows, 'held', 'published') AS decision
    FROM typed_plays WHERE delivery <> 'lines' GROUP BY snapshot_date, delivery
),
in_force AS (
    SELECT *, arg_max(name, number) FILTER (decision = 'published')
        OVER (PARTITION BY snapshot_date ORDER BY number) AS delivery
    FROM judged
)
SELECT snapshot_date, number AS delivery, delivered_rows, rejected_rows, decision,
    count(ms_played) AS silver_rows, TRY_CAST(coalesce(sum(ms_played), 0) AS BIGINT) AS silver_ms
FROM in_force LEFT JOIN silver_deliveries USING (snapshot_date, delivery)
GROUP BY ALL
