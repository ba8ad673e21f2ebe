WITH @users
SELECT @user_fields, snapshot_date::VARCHAR AS snapshot_date,
    snapshot_date::VARCHAR AS source_folder, true AS has_load_time
FROM parsed_users
