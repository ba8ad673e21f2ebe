user_id, email, country, plan_tier, created_at, updated_at
