SELECT snapshot_date, @play_fields,
    count(*) FILTER (NOT resent) AS copies_before, count(*) FILTER (resent) AS copies_after,
    CASE WHEN copies_before = 0 THEN 'added' WHEN copies_after = 0 THEN 'removed'
        ELSE 'recounted' END AS difference
FROM (
    SELECT *, false AS resent FROM play_drops SEMI JOIN play_redrops USING (snapshot_date)
    UNION ALL SELECT *, true FROM play_redrops
)
GROUP BY snapshot_date, @play_fields
HAVING copies_before <> copies_after
