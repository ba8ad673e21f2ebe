WITH cells AS (
    SELECT 'plays' AS feed, * FROM play_drops
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (@play_fields))
    UNION ALL
    SELECT 'users', * FROM user_drops
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (@user_fields))
),
readings AS (
    SELECT feed, snapshot_date, column_name, text,
        @as_times,
        CASE WHEN regexp_full_match(text, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(text AS BIGINT) END
            AS number
    FROM (SELECT *, text AS read_at FROM cells)
)
SELECT feed, snapshot_date, column_name, count(*) AS row_count,
    count(*) - count(text) AS null_values, count(*) FILTER (text = '') AS empty_values,
    count(text) FILTER (suffix(column_name, '_at') AND read_at IS NULL
        OR column_name = 'ms_played' AND number IS NULL) AS unreadable_values,
    count(DISTINCT text) AS distinct_values, max(length(text))::INT AS max_length
FROM readings GROUP BY ALL
