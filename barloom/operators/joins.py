"""Helpers for joining a large, skewed table to a smaller lookup table whose size grows with the market."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.workspace import materialize

BROADCAST_LIMIT_SETTING = "spark.barloom.broadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 32 << 20

# Fixed size per row and per column in Spark's in-memory row format, excluding variable-length data.
_SLOT_BYTES = 8


def _estimate_extra_bytes(name: str, dtype: str) -> Column:
    """Estimate a value's variable-length size. Nested values take at most one slot per two characters of JSON."""
    if dtype in ("string", "binary"):
        return F.zeroifnull(F.octet_length(name))
    return (
        F.zeroifnull(F.octet_length(F.to_json(name))) * (_SLOT_BYTES // 2)
        if "<" in dtype
        else F.lit(0)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and hint a broadcast join if it fits the size limit, or a sort-merge join otherwise.

    Without a hint, Spark only learns a derived table's size after it has started shuffling the minute rows too, and
    its plan-time estimate ignores ``explode``. The limit defaults to 32 MB and can be overridden with
    ``spark.barloom.broadcastBytes``.
    """
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )
    row_bytes = sum(
        (_estimate_extra_bytes(*column) for column in df.dtypes),
        F.lit(_SLOT_BYTES * (1 + len(df.columns))),
    )
    df = materialize(df)
    (total_bytes,) = df.agg(F.zeroifnull(F.sum(row_bytes))).first()
    return df.hint("broadcast" if total_bytes <= max_bytes else "merge")


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``lookup`` that has only a few rows per join key.

    A small lookup is broadcast as usual. Otherwise adaptive query execution splits the hot key across tasks, but only
    if the join does not share its shuffles with an upstream or downstream aggregation on the same key. Adding the
    key's hash to the join keys guarantees separate shuffles.
    """
    key_hash = F.xxhash64(*keys)
    joined = df.withColumn("_digest", key_hash).join(
        lookup.withColumn("_digest", key_hash), ["_digest", *keys], how
    )
    return joined.drop("_digest")
