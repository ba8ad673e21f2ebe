WITH @plays
SELECT @play_fields, snapshot_date, if(is_valid, 'valid', 'invalid') AS side FROM records
