SELECT * FROM play_drops
UNION ALL SELECT * FROM play_redrops ANTI JOIN play_drops USING (play_id, snapshot_date)
UNION ALL SELECT * FROM play_redrops WHERE play_id IS NULL
