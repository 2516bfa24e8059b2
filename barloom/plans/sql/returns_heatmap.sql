WITH tiles AS (
    SELECT symbol, sum(hundredths) / (100 * count(hundredths)) AS avg_return, coalesce(industry, 'Other') AS sector
    FROM equity_days JOIN narrow USING (symbol) WHERE date BETWEEN '2024-01-01' AND '2024-12-31' GROUP BY ALL
)
SELECT *,
    symbol || '<br>' || CASE WHEN avg_return >= 0 THEN '+' ELSE '-' END || printf('%.2f%%', abs(avg_return)) AS label,
    1 AS weight,
    coalesce(nullif(max(abs(avg_return)) OVER (), 0), 1) AS max_abs
FROM tiles
