"""Exchange and broker conventions."""

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Regular trading session, in seconds since midnight in exchange local time. The close is exclusive.
SESSION_OPEN = 9 * HOUR + 15 * MINUTE
SESSION_CLOSE = 15 * HOUR + 30 * MINUTE
SESSION_LENGTH = SESSION_CLOSE - SESSION_OPEN

TRADING_DAYS_PER_YEAR = 252

# The exchange that equity bars are loaded from, and its time zone.
HOME_EXCHANGE = "NSE"
HOME_TIME_ZONE = "Asia/Kolkata"

# Instrument types in the broker's instrument master.
EQUITY = "EQ"
FUTURE = "FUT"
CALL = "CE"
PUT = "PE"

# Index constituent lists: the broad list is ingested, and the narrow list is the dashboard default.
BROAD_LIST = "broad"
NARROW_LIST = "narrow"

# Fallback sector or industry for symbols not classified in any list.
UNCLASSIFIED = "Other"

# The suffix that turns a trading symbol into a public ticker, by exchange.
TICKER_SUFFIXES = {"NSE": ".NS", "BSE": ".BO", "MCX": ".MCX"}

# Maximum days of history per broker request, by candle interval.
DAYS_PER_REQUEST = {
    "minute": 30,
    "3minute": 90,
    "5minute": 90,
    "10minute": 90,
    "15minute": 180,
    "30minute": 180,
    "hour": 400,
    "60minute": 400,
    "day": 2000,
}

# Duration of the broker's intraday candle intervals, in seconds.
INTERVAL_SECONDS = {
    "minute": MINUTE,
    **{f"{count}minute": count * MINUTE for count in (3, 5, 10, 15, 30, 60)},
    "hour": HOUR,
}

# The broker's rate limit error and its retry policy: exponential backoff, doubling the delay, for up to MAX_ATTEMPTS.
THROTTLE_ERROR_TYPE = "NetworkException"
THROTTLE_MESSAGE = "Too many requests"
MAX_ATTEMPTS = 5
INITIAL_BACKOFF_SECONDS = 10

# Named fixed-length bar widths, in seconds.
INTRADAY_WIDTHS = {
    "s": 1,
    "30s": 30,
    "m": MINUTE,
    "3m": 3 * MINUTE,
    "5m": 5 * MINUTE,
    "10m": 10 * MINUTE,
    "15m": 15 * MINUTE,
    "30m": 30 * MINUTE,
    "h": HOUR,
    "4h": 4 * HOUR,
}

# Named calendar-based bar widths.
CALENDAR_WIDTHS = {"d": "day", "w": "week", "mo": "month"}
