WITH @plays
SELECT snapshot_date, is_valid, failed_rules, count(*) AS records FROM records GROUP BY ALL
