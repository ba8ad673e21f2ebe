WITH @users
SELECT snapshot_date, is_valid, failed_rules, count(*) AS records FROM extracts GROUP BY ALL
