WITH RECURSIVE @history_of_lines
SELECT * FROM history
