"""Column expressions for small arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.functions import ColumnOrName


def median_of_sorted(values: ColumnOrName) -> Column:
    """Return the median of an ascending array, or null if empty. For even lengths, average the two middle values."""
    size = F.size(values)
    lower = F.get(values, F.shiftright(size - 1, 1))
    upper = F.get(values, F.shiftright(size, 1))
    return (lower.cast("double") + upper.cast("double")) / 2


def find_missing_ranges(indices: ColumnOrName, length: Column | int) -> Column:
    """Return the maximal ranges within ``0 .. length - 1`` missing from ``indices``, as ``(first, last)`` structs.

    ``indices`` may also contain -1 and ``length``, which are ignored.
    """
    indices = F.sort_array(indices)
    gaps = F.zip_with(
        F.array_prepend(indices, -1),
        F.array_append(indices, length),
        lambda prev_idx, next_idx: F.struct(
            (prev_idx + 1).alias("first"), (next_idx - 1).alias("last")
        ),
    )
    return F.filter(gaps, lambda gap: gap["first"] <= gap["last"])
