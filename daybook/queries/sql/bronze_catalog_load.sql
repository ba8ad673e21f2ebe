WITH @plays
SELECT DISTINCT * FROM parsed_plays
