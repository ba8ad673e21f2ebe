WITH flagged AS (
    SELECT *, (regexp_full_match(ms_played, '\s*[+-]?[0-9]+\s*')
        AND TRY_CAST(ms_played AS BIGINT) >= 0) IS NOT TRUE AS is_bad
    FROM play_drops
)
SELECT snapshot_date, source_file, count(*) AS delivered_rows,
    count(*) - count(user_id) AS missing_user, count(*) FILTER (is_bad) AS bad_duration,
    count(*) FILTER (is_bad OR user_id IS NULL) AS rejected_rows,
    rejected_rows * 10 > delivered_rows AS alert
FROM flagged GROUP BY snapshot_date, source_file
