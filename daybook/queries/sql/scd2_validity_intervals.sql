WITH @stored
SELECT @user_fields, valid_from, next_from AS valid_to, next_from IS NULL AS is_current,
    s.valid_to IS DISTINCT FROM next_from OR s.is_current <> (next_from IS NULL) AS repaired
FROM stored s
