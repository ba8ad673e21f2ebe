SELECT column_name, key_value, count(*) AS estimated_rows,
    (SELECT count(*) FROM play_drops) AS total_rows
FROM play_drops
UNPIVOT INCLUDE NULLS (key_value FOR column_name IN (play_id, user_id, content_id, device_id))
GROUP BY column_name, key_value
HAVING count(*) * 100 >= (SELECT count(*) FROM play_drops)
