WITH @plays
SELECT @play_fields FROM records
