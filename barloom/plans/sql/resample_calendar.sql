SELECT width, symbol, date_trunc(part, date)::DATE AS period_start,
    arg_min(open, timestamp) AS open, max(high) AS high, min(low) AS low, arg_max(close, timestamp) AS close,
    sum(volume)::BIGINT AS volume, count(*) AS bar_count, count(DISTINCT date) AS trading_days
FROM (SELECT *, unnest(['d', 'w', 'mo']) AS width, unnest(['day', 'week', 'month']) AS part FROM equity_bars)
GROUP BY ALL
