WITH RECURSIVE @history_after_all_extracts
SELECT * FROM history
