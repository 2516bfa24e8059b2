SELECT symbol, sum(hundredths) / (100 * count(hundredths)) AS avg_return, coalesce(industry, 'Other') AS sector
FROM equity_days LEFT JOIN narrow USING (symbol) GROUP BY ALL
