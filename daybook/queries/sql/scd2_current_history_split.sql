WITH @versions
SELECT *, if(is_current, 'current', 'history') AS part FROM versions
