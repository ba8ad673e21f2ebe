WITH @plays, @users, @both_feeds
SELECT feed, snapshot_date, delivered_rows AS bronze_rows,
    (SELECT count(*) FROM corrupt_lines c
        WHERE c.feed = r.feed AND c.snapshot_date = r.snapshot_date) AS corrupt_rows,
    rejected_rows, superseded_rows, kept_rows
FROM row_counts r WHERE delivery = 'lines'
