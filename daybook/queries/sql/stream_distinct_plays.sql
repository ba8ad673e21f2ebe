WITH @plays
SELECT @play_fields, snapshot_date FROM records WHERE is_valid AND play_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY play_id ORDER BY snapshot_date, place) = 1
