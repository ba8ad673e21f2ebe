timed AS (
    SELECT *, played_at + to_milliseconds(ms_played) AS ended_at
    FROM plays WHERE played_at IS NOT NULL
)
