SELECT date, count(DISTINCT symbol) AS symbols, count(*) AS bar_count,
    min(timestamp) AS first_bar, max(timestamp) AS last_bar, isodow(date) > 5 AS weekend,
    symbols / max(symbols) OVER (PARTITION BY date_trunc('month', date)) AS coverage
FROM equity_bars GROUP BY date
