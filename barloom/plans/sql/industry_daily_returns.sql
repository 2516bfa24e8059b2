SELECT *, rank() OVER (PARTITION BY date ORDER BY mean_return DESC)::INT AS industry_rank
FROM (
    SELECT date, industry, count(*) AS symbols, sum(hundredths) / (100 * count(*)) AS mean_return,
        first(symbol ORDER BY daily_return DESC, symbol) AS best_symbol,
        first(symbol ORDER BY daily_return, symbol) AS worst_symbol
    FROM equity_days LEFT JOIN broad USING (symbol) WHERE daily_return IS NOT NULL GROUP BY ALL
)
