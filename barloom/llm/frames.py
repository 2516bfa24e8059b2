"""DataFrame helpers shared by the corpus operators."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.workspace import materialize

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTINGS_LOCK = threading.Lock()


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def checkpoint_with_cleanup(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint and let Spark delete its upstream shuffle files immediately.

    A multi-step job then only needs disk space for its largest step, rather than for all steps combined.
    """
    # A DataFrame captures this setting when it is created.
    with _SETTINGS_LOCK, _temporary_conf(df.sparkSession, _SHUFFLE_CLEANUP_KEY, "true"):
        df_with_cleanup = df.select("*")
    return materialize(df_with_cleanup)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, for steps that cost far more than their input size suggests."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def row_key() -> Column:
    """Build a string key that identifies a document even if ``doc_id`` is null or reused. Duplicate rows share a key."""
    return F.concat_ws(
        ":", F.xxhash64("text").cast("string"), F.col("doc_id").cast("string")
    )


def sample_texts(
    docs: DataFrame, candidates: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return a reproducible random sample of full texts for model training, as ``text`` and ``target``.

    ``candidates`` holds the ``doc_id`` and ``target`` of the eligible documents. The sample is capped at ``max_rows``
    texts and ``max_bytes`` in total. Empty texts are excluded, and rows are deduplicated by text and target.
    """
    randomized = candidates.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", "target", uniform("doc_id").alias("draw")
    )
    # Downsample first so that the top-k step merges few rows, regardless of the number of partitions.
    downsampled = randomized.filter(
        F.col("draw") * randomized.count() <= 2 * max_rows + 100
    )
    sampled = downsampled.distinct().orderBy("draw", "target").limit(max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    texts = texts.filter(F.octet_length("text").between(1, max_bytes))
    texts = checkpoint_with_cleanup(
        texts.select("text", "target")
        .distinct()
        .withColumn("draw", uniform("text", "target"))
    )
    sizes = (
        texts.select("draw", F.octet_length("text").alias("size"))
        .orderBy("draw")
        .limit(max_rows)
        .collect()
    )
    num_within_budget = len(
        list(takewhile(max_bytes.__ge__, accumulate(row.size for row in sizes)))
    )
    return texts.filter(
        F.col("draw")
        <= (sizes[num_within_budget - 1].draw if num_within_budget else -1)
    ).drop("draw")
