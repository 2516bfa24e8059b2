WITH actions AS (
    SELECT * FROM corporate_actions
    QUALIFY row_number() OVER (PARTITION BY action_id ORDER BY notice_id DESC) = 1
        AND NOT cancelled AND ex_date <= '2026-03-31'
), factors AS (
    SELECT a.symbol, ex_date,
        CASE WHEN action_type = 'split' AND ratio > 0 THEN 1 / ratio
            WHEN action_type = 'dividend' AND amount > 0 AND amount < close THEN 1 - amount / close END AS of_price,
        CASE WHEN action_type = 'split' AND ratio > 0 THEN ratio END AS of_volume
    FROM actions a ASOF LEFT JOIN (SELECT * FROM equity_bars WHERE close > 0) b
        ON a.symbol = b.symbol AND ex_date::TIMESTAMP > timestamp
)
SELECT symbol, timestamp, open * price_factor AS open, high * price_factor AS high, low * price_factor AS low,
    close * price_factor AS close, volume * volume_factor AS volume, price_factor
FROM (
    SELECT b.*, coalesce(product(of_price), 1) AS price_factor, coalesce(product(of_volume), 1) AS volume_factor
    FROM equity_bars b LEFT JOIN factors f ON b.symbol = f.symbol AND ex_date > date GROUP BY ALL
)
