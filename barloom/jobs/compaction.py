"""Table compaction: rewrite a table without its superseded row versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.times import month_number
from barloom.sources.keyed_table import KeyedTable


def compact(rows: DataFrame, target: KeyedTable) -> None:
    """Copy the latest row per key to ``target``, preserving versions so that later inserts still take precedence.

    The source is unmodified and stays valid until readers are switched over, so an interruption can't lose data. Rows
    already in ``target`` are skipped, so a rerun resumes the copy.
    """
    target.copy_in(target.layout.latest(rows), disjoint_files=True)


def build_compaction_report(rows: DataFrame, target: KeyedTable) -> DataFrame:
    """Return monthly ``rows_before`` for the source bars, and ``rows_after`` and ``volume_after`` for ``target``."""
    before = rows.groupBy(month_number("timestamp").alias("yyyymm")).agg(
        F.count("*").alias("rows_before")
    )
    after = (
        target.rows()
        .groupBy("yyyymm")
        .agg(F.count("*").alias("rows_after"), F.sum("volume").alias("volume_after"))
    )
    return before.join(after, "yyyymm", "left")
