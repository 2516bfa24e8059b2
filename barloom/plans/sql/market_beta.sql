WITH market AS (
    SELECT date, sum(hundredths) / (100 * count(hundredths)) AS x
    FROM equity_days SEMI JOIN narrow USING (symbol) GROUP BY date
)
SELECT symbol, count(*) AS days,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(daily_return, x) END AS beta,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(daily_return, x) END AS alpha,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT daily_return) > 1 THEN corr(daily_return, x) ^ 2 END AS r_squared
FROM equity_days JOIN market USING (date) WHERE daily_return IS NOT NULL AND x IS NOT NULL
GROUP BY symbol HAVING count(*) >= 20
