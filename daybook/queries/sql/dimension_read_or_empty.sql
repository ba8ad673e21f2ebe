WITH RECURSIVE @history_of_extracts
SELECT * FROM history
