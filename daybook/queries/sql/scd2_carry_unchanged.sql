WITH RECURSIVE @history_after_one_extract
SELECT * EXCLUDE (action) FROM traced WHERE action = 'carried'
