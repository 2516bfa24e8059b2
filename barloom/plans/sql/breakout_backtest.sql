WITH bars AS (
    SELECT unnest([15, 30, 60]) AS range_minutes, symbol, date, timestamp, close FROM equity_bars
    WHERE close > 0 AND timestamp::TIME >= '09:15' AND timestamp::TIME < '15:30'
), ranges AS (
    SELECT range_minutes, symbol, date, min(close) AS bottom, max(close) AS top FROM bars
    WHERE timestamp::TIME < TIME '09:15' + to_minutes(range_minutes) GROUP BY ALL
), signals AS (
    SELECT range_minutes, symbol, date, bottom, top, min(timestamp) AS signal_at,
        arg_min(if(close > top, 'long', 'short'), timestamp) AS side
    FROM bars JOIN ranges USING (range_minutes, symbol, date) WHERE close NOT BETWEEN bottom AND top GROUP BY ALL
), entries AS (
    SELECT range_minutes, symbol, date, side, min(timestamp) AS entry_at, arg_min(close, timestamp) AS entry_price,
        min(timestamp) FILTER (if(side = 'long', close < bottom, close > top)) AS stop_at
    FROM bars JOIN signals USING (range_minutes, symbol, date) WHERE timestamp > signal_at GROUP BY ALL
), exits AS (
    SELECT range_minutes, symbol, date, side, entry_at, entry_price,
        coalesce(min(timestamp) FILTER (timestamp > stop_at), max(timestamp)) AS exit_at
    FROM bars JOIN entries USING (range_minutes, symbol, date) GROUP BY ALL
)
SELECT *, sum(return_pct) OVER (PARTITION BY range_minutes, symbol ORDER BY date) AS cumulative_pct
FROM (
    SELECT exits.*, close AS exit_price,
        (close - entry_price) / entry_price * if(side = 'long', 100, -100) AS return_pct
    FROM exits JOIN bars USING (range_minutes, symbol, date) WHERE timestamp = exit_at
)
