SELECT *, coalesce(nullif(max(abs(avg_return)) OVER (PARTITION BY request_id), 0), 1) AS max_abs
FROM (
    SELECT request_id, symbol, sum(hundredths) / (100 * count(hundredths)) AS avg_return,
        coalesce(industry, 'Other') AS sector
    FROM request_symbols JOIN equity_days USING (symbol) LEFT JOIN narrow USING (symbol)
    WHERE heatmap_type = 'returns' AND date BETWEEN start_date AND end_date
    GROUP BY ALL
)
