SELECT exchange, symbol, expiry, date, strike,
    c.close AS call_close, c.oi AS call_oi, coalesce(c.volume, 0) AS call_volume,
    p.close AS put_close, p.oi AS put_oi, coalesce(p.volume, 0) AS put_volume
FROM (SELECT * FROM option_days WHERE opt_type = 'CE') c
FULL JOIN (SELECT * FROM option_days WHERE opt_type = 'PE') p USING (exchange, symbol, expiry, date, strike)
