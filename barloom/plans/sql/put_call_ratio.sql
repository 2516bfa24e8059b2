WITH traded AS (
    SELECT exchange, symbol, date,
        coalesce(sum(volume) FILTER (opt_type = 'CE'), 0)::BIGINT AS call_volume,
        coalesce(sum(volume) FILTER (opt_type = 'PE'), 0)::BIGINT AS put_volume
    FROM option_days GROUP BY ALL
), standing AS (
    SELECT exchange, symbol, t.date, expiry, strike, opt_type, arg_max(oi, d.date) AS oi
    FROM traded t JOIN option_days d USING (exchange, symbol) WHERE t.date BETWEEN d.date AND expiry GROUP BY ALL
)
SELECT *, put_volume / nullif(call_volume, 0) AS volume_ratio, put_oi / nullif(call_oi, 0) AS oi_ratio
FROM (
    SELECT exchange, symbol, date, call_volume, put_volume,
        coalesce(sum(oi) FILTER (opt_type = 'CE'), 0)::BIGINT AS call_oi,
        coalesce(sum(oi) FILTER (opt_type = 'PE'), 0)::BIGINT AS put_oi
    FROM traded LEFT JOIN standing USING (exchange, symbol, date) GROUP BY ALL
)
