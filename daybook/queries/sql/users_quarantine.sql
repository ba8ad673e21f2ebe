WITH @users
SELECT @user_fields, snapshot_date::VARCHAR AS snapshot_date, failed_rules
FROM extracts WHERE NOT is_valid
