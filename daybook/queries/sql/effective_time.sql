WITH @users
SELECT snapshot_date, user_id, created_at, updated_at, effective_at FROM extracts
