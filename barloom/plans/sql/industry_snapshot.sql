SELECT * FROM narrow_tree WHERE date = '2026-02-20'
