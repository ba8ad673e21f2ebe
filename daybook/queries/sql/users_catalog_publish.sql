SELECT 'failed' AS stage, * FROM (WITH @versions SELECT * FROM versions)
UNION ALL
SELECT 'published', * FROM (WITH RECURSIVE @history_after_all_extracts SELECT * FROM history)
