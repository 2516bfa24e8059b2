WITH standing AS (
    SELECT exchange, symbol, expiry, t.date, strike, opt_type, arg_max(oi, d.date) AS oi
    FROM (SELECT DISTINCT exchange, symbol, expiry, date FROM option_days) t
    JOIN option_days d USING (exchange, symbol, expiry) WHERE d.date <= t.date GROUP BY ALL
), payouts AS (
    SELECT exchange, symbol, expiry, date, c.strike,
        sum(oi::DECIMAL(20, 0)
            * greatest(CASE opt_type WHEN 'CE' THEN c.strike - s.strike ELSE s.strike - c.strike END, 0)) AS amount
    FROM (SELECT DISTINCT exchange, symbol, expiry, date, strike FROM standing) c
    JOIN standing s USING (exchange, symbol, expiry, date) GROUP BY ALL
)
SELECT exchange, symbol, expiry, date, count(*) AS strike_count,
    first(strike ORDER BY amount, strike) AS max_pain_strike, min(amount)::DECIMAL(38, 2) AS payout
FROM payouts GROUP BY ALL
