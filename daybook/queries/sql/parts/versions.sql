versions AS (
    SELECT user_id, email, country, plan_tier,
        make_timestamp(epoch_us(COLUMNS('_at$|^valid_'))), is_current
    FROM user_versions
)
