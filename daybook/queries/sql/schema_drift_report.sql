WITH @plays, @users,
objects AS (
    SELECT *, row_number() OVER () AS line_no
    FROM (SELECT 'plays' AS feed, * FROM play_json UNION ALL SELECT 'users', * FROM user_json)
),
fields AS (
    SELECT feed, snapshot_date, field.key AS field_name,
        CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type) END AS json_type
    FROM objects, json_each(object) AS field
    QUALIFY row_number() OVER (PARTITION BY line_no, field.key ORDER BY field.id DESC) = 1
)
SELECT feed, snapshot_date, field_name, json_type, count(*) AS line_count,
    field_name IN string_split(if(feed = 'plays', '@play_fields', '@user_fields'), ', ')
        AS declared,
    min(snapshot_date) OVER (PARTITION BY feed, field_name, json_type) AS first_seen
FROM fields GROUP BY feed, snapshot_date, field_name, json_type
