SELECT * FROM narrow_tree WHERE date = (SELECT max(date) FROM narrow_tree)
