"""Black-Scholes implied volatility for European options, assuming zero interest rates and no dividends."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions import ColumnOrName
from barloom.functions.times import timestamp_at_second, seconds_between
from barloom.market import CALL, DAY, SESSION_CLOSE
from barloom.operators.bars import get_current_bars
from barloom.operators.options import filter_calls_and_puts
from barloom.operators.spot import SYMBOL_TIMESTAMP_KEY, spot_prices
from barloom.schemas import DOUBLE, OPTION_KEY

# Annualized volatility bounds. A price is solvable if it lies more than PRICE_MARGIN inside the range they imply.
MIN_VOL = 0.01
MAX_VOL = 5.0
PRICE_MARGIN = 0.001

_MAX_STEPS = 100
_TOLERANCE = 1e-12

# Hart's rational approximation of the normal tail (Computer Approximations, 1968), highest power first.
_TAIL_NUMERATOR = (
    3.52624965998911e-02,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_TAIL_DENOMINATOR = (
    8.83883476483184e-02,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)


def normal_cdf(x: np.ndarray) -> np.ndarray:
    """Compute the standard normal CDF, accurate to about 1e-15."""
    abs_x = np.abs(x)
    tail = (
        np.exp(-x * x / 2)
        * np.polyval(_TAIL_NUMERATOR, abs_x)
        / np.polyval(_TAIL_DENOMINATOR, abs_x)
    )
    return np.where(x > 0, 1 - tail, tail)


def _time_value_and_slope(
    spot: np.ndarray, strike: np.ndarray, total_vol: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the time value (equal for calls and puts) and its derivative w.r.t. ``total_vol = vol * sqrt(years)``."""
    low = np.minimum(spot, strike)
    high = np.maximum(spot, strike)
    d1 = np.log(low / high) / total_vol + total_vol / 2
    return low * normal_cdf(d1) - high * normal_cdf(d1 - total_vol), low * np.exp(
        -d1 * d1 / 2
    ) / np.sqrt(2 * np.pi)


def solve_volatility(
    spot: np.ndarray, strike: np.ndarray, years: np.ndarray, time_value: np.ndarray
) -> np.ndarray:
    """Return the implied volatility for each ``time_value``, or NaN if there is no solution within bounds.

    Uses Newton's method on the log price, falling back to bisection whenever a step leaves the bracket.
    """
    with np.errstate(all="ignore"):
        low = MIN_VOL * np.sqrt(years)
        high = MAX_VOL * np.sqrt(years)
        solvable = (spot > 0) & (strike > 0) & (years > 0)
        solvable &= (
            time_value - _time_value_and_slope(spot, strike, low)[0] > PRICE_MARGIN
        )
        solvable &= (
            _time_value_and_slope(spot, strike, high)[0] - time_value > PRICE_MARGIN
        )
        total_vol = np.where(solvable, np.sqrt(low * high), np.nan)
        active = np.flatnonzero(solvable)
        for _ in range(_MAX_STEPS):
            if not len(active):
                break
            guess = total_vol[active]
            value, slope = _time_value_and_slope(spot[active], strike[active], guess)
            too_low = value < time_value[active]
            low[active], high[active] = np.where(too_low, guess, low[active]), np.where(
                too_low, high[active], guess
            )
            newton = guess - np.log(value / time_value[active]) * value / slope
            total_vol[active] = np.where(
                (newton >= low[active]) & (newton <= high[active]),
                newton,
                (low[active] + high[active]) / 2,
            )
            active = active[np.abs(total_vol[active] - guess) > _TOLERANCE * guess]
        return total_vol / np.sqrt(years)


@F.arrow_udf(DOUBLE)
def _solve_volatility_udf(
    spot: pa.Array, strike: pa.Array, years: pa.Array, time_value: pa.Array
) -> pa.Array:
    columns = [
        column.to_numpy(zero_copy_only=False)
        for column in (spot, strike, years, time_value)
    ]
    return pa.array(solve_volatility(*columns), from_pandas=True)


def years_to_expiry(timestamp: ColumnOrName) -> Column:
    """Return the time from ``timestamp`` to the session close on ``expiry``, in 365-day years."""
    return seconds_between(timestamp, timestamp_at_second("expiry", SESSION_CLOSE)) / (
        365 * DAY
    )


def implied_volatility(option_rows: DataFrame, share_rows: DataFrame) -> DataFrame:
    """Return the spot price (the underlying's latest close that day) and implied volatility per call and put bar."""
    calls_and_puts = filter_calls_and_puts(option_rows)
    bars_with_spot = get_current_bars(calls_and_puts, OPTION_KEY).join(
        spot_prices(calls_and_puts, share_rows), SYMBOL_TIMESTAMP_KEY, "left"
    )
    spot = F.col("spot_close")
    strike = F.col("strike").cast("double")
    intrinsic = F.greatest(
        F.when(F.col("opt_type") == CALL, spot - strike).otherwise(strike - spot),
        F.lit(0.0),
    )
    volatility = _solve_volatility_udf(
        spot, strike, years_to_expiry("timestamp"), F.col("close") - intrinsic
    )
    return bars_with_spot.select(
        *OPTION_KEY, "timestamp", spot.alias("spot"), volatility.alias("implied_vol")
    )
