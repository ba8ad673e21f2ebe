SELECT * REPLACE (snapshot_date::VARCHAR AS snapshot_date)
FROM play_drops d
WHERE d.snapshot_date = (SELECT max(snapshot_date) FROM play_drops)
