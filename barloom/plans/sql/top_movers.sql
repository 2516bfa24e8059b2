SELECT date, 'gainer' AS side, row_number() OVER (PARTITION BY date ORDER BY daily_return DESC, symbol)::INT AS place,
    symbol, daily_return
FROM equity_days WHERE daily_return > 0 QUALIFY place <= 10
UNION ALL
SELECT date, 'loser', row_number() OVER (PARTITION BY date ORDER BY daily_return, symbol)::INT AS place,
    symbol, daily_return
FROM equity_days WHERE daily_return < 0 QUALIFY place <= 10
