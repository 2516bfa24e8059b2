WITH leaves AS (
    SELECT coalesce(sector, 'Other') AS sector, coalesce(industry, 'Other') AS industry, symbol,
        avg(daily_return) AS mean, sum(turnover) AS traded
    FROM equity_days LEFT JOIN broad USING (symbol) GROUP BY ALL HAVING count(daily_return) > 0
)
SELECT bit_count(grouping(industry, symbol))::INT AS level, sector, industry, symbol,
    count(*) AS weight, sum(traded) AS turnover, avg(mean) AS avg_return,
    sum(mean * traded) / nullif(sum(traded), 0) AS weighted_return
FROM leaves GROUP BY sector, ROLLUP (industry, symbol)
