WITH RECURSIVE @history_after_one_extract
SELECT * FROM traced
