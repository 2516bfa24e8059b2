SELECT request_id, r.symbol, coalesce(sum(bar_count), 0)::BIGINT AS bar_count
FROM request_symbols r LEFT JOIN equity_days d ON r.symbol = d.symbol AND date BETWEEN start_date AND end_date
GROUP BY ALL
