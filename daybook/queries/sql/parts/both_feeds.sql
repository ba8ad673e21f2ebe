both_feeds AS (
    SELECT 'plays' AS feed, delivery, snapshot_date, play_id AS record_key, is_valid
    FROM typed_plays
    UNION ALL SELECT 'users', delivery, snapshot_date, user_id, is_valid FROM typed_users
),
row_counts AS (
    SELECT feed, delivery, snapshot_date, count(*) AS delivered_rows,
        count(*) FILTER (NOT is_valid) AS rejected_rows,
        count(*) FILTER (is_valid) - count(DISTINCT [record_key]) FILTER (is_valid)
            AS superseded_rows,
        count(DISTINCT [record_key]) FILTER (is_valid) AS kept_rows
    FROM both_feeds GROUP BY ALL
),
corrupt_lines AS (
    SELECT 'plays' AS feed, snapshot_date, _corrupted FROM parsed_plays WHERE _corrupted IS NOT NULL
    UNION ALL
    SELECT 'users', snapshot_date, _corrupted FROM parsed_users WHERE _corrupted IS NOT NULL
)
