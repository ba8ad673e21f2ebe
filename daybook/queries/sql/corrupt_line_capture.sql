WITH @plays, @users, @both_feeds
SELECT feed, snapshot_date, _corrupted AS corrupted, count(*) AS copies
FROM corrupt_lines GROUP BY ALL
