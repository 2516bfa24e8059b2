SELECT exchange, symbol, expiry, date, close_price AS spot, strike, c.close + p.close AS straddle,
    straddle / spot * 100 AS implied_move_pct
FROM option_days c JOIN option_days p USING (exchange, symbol, expiry, date, strike)
JOIN equity_days USING (symbol, date)
WHERE c.opt_type = 'CE' AND p.opt_type = 'PE' AND c.close > 0 AND p.close > 0 AND close_price > 0
QUALIFY row_number() OVER (PARTITION BY exchange, symbol, expiry, date ORDER BY abs(strike::DOUBLE - spot), strike) = 1
