SELECT @user_fields, snapshot_date, min(source_file) AS source_file
FROM user_drops GROUP BY ALL
