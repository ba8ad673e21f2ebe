WITH @versions,
days AS (
    SELECT unnest(generate_series(DATE '2025-01-01', DATE '2025-10-03', INTERVAL 1 DAY)) AS instant
),
in_force AS (
    SELECT instant::DATE AS count_date, country, plan_tier
    FROM versions JOIN days ON valid_from <= instant AND coalesce(valid_to, 'infinity') > instant
    QUALIFY row_number() OVER (
        PARTITION BY instant, user_id ORDER BY valid_from DESC, country DESC, plan_tier DESC) = 1
)
SELECT *, count(*) AS accounts FROM in_force GROUP BY ALL
