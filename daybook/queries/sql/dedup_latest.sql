WITH @plays
SELECT @play_fields, snapshot_date FROM records WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY play_id ORDER BY place, snapshot_date DESC) = 1
