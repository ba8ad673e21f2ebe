WITH @users
SELECT @user_fields, effective_at,
    min(snapshot_date) OVER (PARTITION BY user_id) AS first_seen,
    max(snapshot_date) OVER (PARTITION BY user_id) AS last_seen
FROM snapshots
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY effective_at DESC, snapshot_date DESC) = 1
