WITH @plays, @users, @both_feeds,
keyed AS (SELECT * FROM both_feeds WHERE delivery = 'first' AND record_key IS NOT NULL),
rejected AS (
    SELECT feed, record_key, count(*) AS rejected_rows,
        min(snapshot_date) AS first_rejected, max(snapshot_date) AS last_rejected
    FROM keyed WHERE NOT is_valid GROUP BY ALL
)
SELECT rejected.*, min(snapshot_date) FILTER (snapshot_date >= last_rejected) AS recovered_on,
    CASE WHEN bool_or(snapshot_date >= last_rejected) THEN 'recovered'
        WHEN count(snapshot_date) > 0 THEN 'earlier_only' ELSE 'never_valid' END AS status
FROM rejected LEFT JOIN (SELECT * FROM keyed WHERE is_valid) USING (feed, record_key)
GROUP BY ALL
