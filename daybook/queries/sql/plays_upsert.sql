WITH @plays
SELECT @play_fields, event_date, first_delivered, last_delivered FROM plays
