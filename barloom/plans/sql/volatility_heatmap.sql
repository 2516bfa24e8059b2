WITH kept AS (
    SELECT * FROM equity_days SEMI JOIN narrow USING (symbol) WHERE date BETWEEN '2024-01-01' AND '2024-12-31'
), grid AS (
    SELECT symbol, unnest((SELECT list(DISTINCT date) FROM kept)) AS date FROM (SELECT DISTINCT symbol FROM kept)
)
SELECT symbol, strftime(date, '%Y-%m-%d') AS date, volatility FROM grid LEFT JOIN kept USING (symbol, date)
