"""Column expressions. They use built-in functions only, so they run in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, passing existing columns through."""
    return F.col(value) if isinstance(value, str) else value
