(delivery = 'again'
    OR delivery = 'first' AND snapshot_date NOT IN (SELECT snapshot_date FROM play_redrops))
