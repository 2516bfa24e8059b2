WITH RECURSIVE linked AS (
    SELECT symbol, peer FROM correlations WHERE correlation >= 0.7
), reachable (symbol, other) AS (
    SELECT symbol, symbol FROM equity_days
    UNION
    SELECT r.symbol, l.peer FROM reachable r JOIN linked l ON l.symbol = r.other
)
SELECT symbol, min(other) AS group_symbol, count(*) AS group_size,
    (SELECT count(*) FROM linked l WHERE l.symbol = r.symbol) AS links
FROM reachable r GROUP BY symbol
