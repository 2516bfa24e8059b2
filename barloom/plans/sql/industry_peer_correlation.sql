SELECT c.symbol, row_number() OVER (PARTITION BY c.symbol ORDER BY correlation DESC, peer)::INT AS place,
    a.industry, peer, common_days, correlation
FROM correlations c JOIN broad a ON a.symbol = c.symbol JOIN broad b ON b.symbol = peer AND b.industry = a.industry
QUALIFY place <= 3
