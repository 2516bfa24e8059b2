"""String expressions for parsing user-entered symbol lists, formatting labels and small map lookups."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.functions import ColumnOrName, as_column

# Matches from the first to the last character that isn't Unicode whitespace. ``trim`` only removes plain spaces.
_TRIMMED_TEXT_PATTERN = r"(?s)\P{IsWhite_Space}(?:.*\P{IsWhite_Space})?"


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_extract(text, _TRIMMED_TEXT_PATTERN, 0)


def is_blank(text: ColumnOrName) -> Column:
    """Return true for null, empty and whitespace-only strings."""
    return F.coalesce(strip(text) == "", F.lit(True))


def typed_symbols(text: ColumnOrName) -> Column:
    """Parse comma-separated user input into distinct, trimmed, uppercase symbols, dropping blanks."""
    symbols = F.transform(F.split(text, ","), lambda symbol: F.upper(strip(symbol)))
    return F.array_distinct(F.array_remove(symbols, ""))


def signed_percent(value: ColumnOrName) -> Column:
    """Format a percentage like ``+1.23%``. The double's exact value is rounded half to even, so 2.675 gives 2.67."""
    sign = F.when(as_column(value) >= 0, "+").otherwise("-")
    return F.concat(
        sign, F.call_function("format_number", F.abs(value), F.lit("0.00")), F.lit("%")
    )


def map_lookup(mapping: Mapping[str, object], key: ColumnOrName) -> Column:
    """Look up ``key`` in a map literal built from ``mapping``, returning null if it is missing."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))),
        as_column(key),
    )
