-- Definitions that the statements in this folder share.
WITH equity_bars AS (
    SELECT *, timestamp::DATE AS date FROM equity_1min
    QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY ingest_seq DESC) = 1
), futures_bars AS (
    SELECT *, timestamp::DATE AS date FROM futures_1min
    QUALIFY row_number() OVER (PARTITION BY symbol, expiry, timestamp ORDER BY ingest_seq DESC) = 1
), option_bars AS (
    SELECT *, timestamp::DATE AS date FROM options_1min
    QUALIFY row_number() OVER (
        PARTITION BY exchange, symbol, expiry, strike, opt_type, timestamp ORDER BY ingest_seq DESC
    ) = 1
), equity_days AS (
    SELECT symbol, date,
        arg_min(close, timestamp) AS open_price,
        arg_max(close, timestamp) AS close_price,
        round_even((close_price - open_price) / nullif(open_price, 0) * 100 * 100, 0) AS hundredths,
        hundredths / 100 + 0.0 AS daily_return,
        round_even(stddev_pop(close) / nullif(avg(close), 0) * 100 * 100, 0) / 100 + 0.0 AS volatility,
        count(*) AS bar_count,
        sum(volume)::BIGINT AS day_volume,
        sum(close * volume) AS turnover
    FROM equity_bars GROUP BY symbol, date
), futures_days AS (
    SELECT symbol, expiry, date, arg_max(close, timestamp) AS close, arg_max(oi, timestamp) AS oi
    FROM futures_bars GROUP BY ALL
), option_days AS (
    SELECT exchange, symbol, expiry, strike, opt_type, date,
        arg_max(close, timestamp) AS close, arg_max(oi, timestamp) AS oi, sum(volume)::BIGINT AS volume
    FROM option_bars WHERE opt_type IN ('CE', 'PE') GROUP BY ALL
), members AS (
    SELECT * FROM constituents WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY list_name, symbol ORDER BY pos DESC) = 1
), broad AS (
    SELECT symbol, sector, industry FROM members WHERE list_name = 'broad'
), narrow AS (
    SELECT symbol, industry FROM members WHERE list_name = 'narrow'
), master AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(expiry, '\d{4}-\d{2}-\d{2}') AND expiry >= '0001'
            THEN try_cast(expiry AS DATE) END AS expiry
    ),
        exchange || ':' || tradingsymbol AS id,
        tradingsymbol || CASE exchange WHEN 'NSE' THEN '.NS' WHEN 'BSE' THEN '.BO' WHEN 'MCX' THEN '.MCX' END AS ticker
    FROM instruments
), token_instruments AS (
    SELECT * FROM master QUALIFY row_number() OVER (PARTITION BY instrument_token ORDER BY pos) = 1
), broad_tokens AS (
    SELECT b.symbol, nullif(i.instrument_token, 0) AS instrument_token
    FROM broad b LEFT JOIN (SELECT * FROM instruments WHERE exchange = 'NSE' AND instrument_type = 'EQ') i
        ON i.tradingsymbol = b.symbol OR contains(i.tradingsymbol, b.symbol || '-')
    QUALIFY row_number() OVER (PARTITION BY b.symbol ORDER BY i.tradingsymbol <> b.symbol, i.pos) = 1
), checked_candles AS (
    SELECT DISTINCT *,
        CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND date >= '0001'
            THEN try_cast(left(date, 19) AS TIMESTAMP) END AS timestamp,
        coalesce(isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close), false) AS has_prices
    FROM candles
), valid_candles AS (
    SELECT * FROM checked_candles WHERE timestamp IS NOT NULL AND has_prices AND volume >= 0
), listed_candles AS (
    SELECT symbol, instrument_token, 'NSE' AS exchange, timestamp, open, high, low, close, volume, candle_seq
    FROM valid_candles JOIN broad_tokens USING (instrument_token)
), first_listed_candles AS (
    SELECT * EXCLUDE (candle_seq), min(candle_seq) AS candle_seq FROM listed_candles GROUP BY ALL
), request_symbols AS (
    SELECT request_id, heatmap_type, start_date, end_date,
        upper(replace(regexp_replace(item, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), 'ß', 'SS')) AS symbol
    FROM (SELECT *, unnest(string_split(symbols_raw, ',')) AS item FROM heatmap_requests)
    WHERE symbol <> ''
    UNION
    SELECT request_id, heatmap_type, start_date, end_date, unnest((SELECT list(symbol) FROM narrow))
    FROM heatmap_requests WHERE regexp_full_match(coalesce(symbols_raw, ''), '[\t-\r\x85\pZ]*')
), narrow_tree AS (
    SELECT grouping(symbol)::INT AS level, industry, symbol, date, count(*) AS weight,
        sum(hundredths) / (100 * count(hundredths)) AS daily_return
    FROM equity_days SEMI JOIN narrow USING (symbol) LEFT JOIN broad USING (symbol)
    GROUP BY GROUPING SETS ((date, industry, symbol), (date, industry))
), correlations AS (
    SELECT a.symbol, b.symbol AS peer, count(*) AS common_days, corr(a.hundredths, b.hundredths) AS correlation
    FROM equity_days a JOIN equity_days b ON a.date = b.date AND a.symbol <> b.symbol
    WHERE a.hundredths IS NOT NULL AND b.hundredths IS NOT NULL
    GROUP BY a.symbol, b.symbol
    HAVING count(*) >= 20 AND min(a.hundredths) < max(a.hundredths) AND min(b.hundredths) < max(b.hundredths)
)
