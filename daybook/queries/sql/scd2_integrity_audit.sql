WITH @stored
SELECT user_id, count(*) AS versions, count(*) FILTER (is_current) AS current_rows,
    count(*) FILTER (valid_to < next_from) AS gaps,
    count(*) FILTER (coalesce(valid_to, 'infinity') > next_from) AS overlapping,
    count(*) FILTER (valid_to < valid_from) AS backward,
    count(*) FILTER (valid_to = valid_from) AS empty_intervals,
    count(*) FILTER (is_current <> (valid_to IS NULL)) AS wrong_flags,
    current_rows = 1 AND gaps + overlapping + backward + wrong_flags = 0 AS sound
FROM stored GROUP BY user_id
