LEFT JOIN LATERAL (
    SELECT country, plan_tier, valid_from FROM versions v
    WHERE v.user_id = p.user_id AND valid_from <= played_at
        AND (valid_to IS NULL OR valid_to > played_at)
    ORDER BY valid_from DESC, country DESC, plan_tier DESC LIMIT 1
) ON true
