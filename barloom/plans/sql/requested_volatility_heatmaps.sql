SELECT request_id, symbol, date, volatility,
    dense_rank() OVER (PARTITION BY request_id ORDER BY symbol)::INT AS row_no,
    dense_rank() OVER (PARTITION BY request_id ORDER BY date)::INT AS column_no
FROM request_symbols JOIN equity_days USING (symbol)
WHERE heatmap_type IS DISTINCT FROM 'returns' AND date BETWEEN start_date AND end_date
