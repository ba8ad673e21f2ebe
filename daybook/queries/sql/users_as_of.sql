WITH @versions,
instants AS (SELECT unnest(['2025-01-01', '2025-09-15', '2025-10-01'])::TIMESTAMP AS as_of)
SELECT as_of, user_id, email, country, plan_tier, valid_from
FROM versions JOIN instants ON valid_from <= as_of AND (valid_to IS NULL OR valid_to > as_of)
QUALIFY row_number() OVER (
    PARTITION BY as_of, user_id
    ORDER BY valid_from DESC, country DESC, plan_tier DESC, email DESC) = 1
