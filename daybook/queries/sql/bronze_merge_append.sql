SELECT @play_fields, snapshot_date, min(load_no) AS load_no
FROM (SELECT *, 1 AS load_no FROM play_drops UNION ALL SELECT *, 2 FROM play_redrops)
GROUP BY ALL
