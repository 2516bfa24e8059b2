"""Source mixing to target weights using Poisson resampling, in pure Spark SQL.

A source's sampling rate is its target size divided by its actual size. Each document's copy count is drawn from a
Poisson distribution with that mean, so the mixture matches the target in expectation. Counts are drawn independently
and documents are never partitioned by source, so large sources don't cause skew.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.frames import checkpoint_with_cleanup, get_shuffle_partitions, uniform
from barloom.operators.joins import broadcast_if_small

# Up to this mean, P(X = 0) is safe from underflow, so CDF inversion can start at zero.
_SMALL_MEAN = 200
# Beyond this many standard deviations from the mean, probabilities are below the resolution of a uniform double.
_DEVIATIONS = 9
# Maximum copies exploded from a single row, for sources whose sampling rate exceeds this value.
_COPIES_PER_ROW = 32


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``."""
    max_deviation = _DEVIATIONS * F.sqrt(mean)
    min_count = F.when(mean > _SMALL_MEAN, F.floor(mean - max_deviation)).otherwise(0)
    # Approximate the log-factorial with Stirling's series.
    log_pmf = (
        min_count * F.log(mean / min_count)
        + min_count
        - mean
        - F.log(2 * math.pi * min_count) / 2
        - 1 / (12 * min_count)
    )
    initial_pmf = F.when(
        mean > _SMALL_MEAN, F.exp(log_pmf + 1 / (360 * F.pow(min_count, 3)))
    ).otherwise(F.exp(-mean))

    def make_state(count: Column, pmf: Column, cdf: Column) -> Column:
        return F.struct(count.alias("count"), pmf.alias("mass"), cdf.alias("total"))

    def accumulate_cdf(acc: Column, count: Column) -> Column:
        pmf = acc["mass"] * mean / count
        return F.when(acc["total"] > probability, acc).otherwise(
            make_state(count, pmf, acc["total"] + pmf)
        )

    counts = F.sequence(min_count + 1, F.ceil(mean + max_deviation) + 2 * _DEVIATIONS)
    return F.aggregate(
        counts,
        make_state(min_count, initial_pmf, initial_pmf),
        accumulate_cdf,
        lambda acc: acc["count"],
    )


def _source_weight(
    weights: Mapping[str | None, float] | None, exponent: float
) -> Column:
    if weights is None:
        return F.pow("size", exponent)
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    weight_by_source = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(weight_by_source)), F.lit(list(weight_by_source.values()))
    ).cast("map<string, double>")
    configured_weight = F.zeroifnull(
        F.try_element_at(weight_map, F.col("source").cast("string"))
    )
    return F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
        configured_weight
    )


def compute_sampling_rates(
    docs_df: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    total_chars: int | None = None,
) -> DataFrame:
    """Compute the ``size`` in characters, ``target_share`` of the mixture and sampling ``rate`` of each ``source``.

    ``weights`` is keyed by source, with None for the null source. Unlisted sources get zero weight. By default, a
    source's weight is its size raised to ``exponent``, which balances large and small sources. Weights are normalized
    to sum to 1 over non-empty sources. The target mixture size is ``total_chars``, defaulting to the corpus size.
    """
    sizes_df = docs_df.groupBy("source").agg(
        F.zeroifnull(F.sum(F.length("text"))).alias("size")
    )
    weighted_df = sizes_df.withColumn(
        "weight",
        F.when(F.col("size") > 0, _source_weight(weights, exponent)).otherwise(0.0),
    )
    weighted_df = checkpoint_with_cleanup(weighted_df)
    corpus_chars, total_weight = weighted_df.agg(
        F.zeroifnull(F.sum("size")), F.zeroifnull(F.sum("weight"))
    ).first()
    target_share = F.zeroifnull(F.try_divide("weight", F.lit(total_weight)))
    rate = F.zeroifnull(
        F.try_divide(
            target_share * (corpus_chars if total_chars is None else total_chars),
            "size",
        )
    )
    return weighted_df.select(
        "source", "size", target_share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(docs_df: DataFrame, rates_df: DataFrame, seed: int = 0) -> DataFrame:
    """Resample ``docs_df`` (``doc_id``, ``text``, ``source``) at each source's ``rate`` and randomize the row order.

    Adds ``rate``, ``copies``, ``copy_no`` (one-based) and ``shuffle_key``, replacing input columns with the same names.
    The result is globally sorted by ``shuffle_key``, with ties in arbitrary order. Copy counts and ordering depend only
    on the seed and each row's id and text (both nullable), so task retries produce the same rows.

    Duplicate rows get the same copy count. Sources without a rate and documents that draw zero copies are dropped.
    Empty and very long texts get no special handling. Empty input produces empty output.
    """
    sampling_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    packed_df = docs_df.select(F.struct("*").alias("doc"), sampling_hash.alias("draw"))
    num_partitions = get_shuffle_partitions(docs_df)

    def sample_copy_counts(rate_filter: Column) -> DataFrame:
        lookup_df = broadcast_if_small(
            rates_df.select("source", F.col("rate").cast("double")).filter(rate_filter)
        )
        joined_df = packed_df.join(
            lookup_df, F.col("doc.source").eqNullSafe(F.col("source"))
        )
        return joined_df.select(
            "doc",
            "draw",
            "rate",
            poisson_quantile(uniform("draw"), F.col("rate")).alias("copies"),
        )

    def explode_sequence(start: Column, stop: Column, step: int = 1) -> Column:
        return F.explode(F.when(start <= stop, F.sequence(start, stop, F.lit(step))))

    rate = F.col("rate")
    copies = F.col("copies")
    batch_start = F.col("first")
    low_rate_df = sample_copy_counts((rate > 0) & (rate <= _COPIES_PER_ROW)).withColumn(
        "copy_no", explode_sequence(F.lit(1), copies)
    )
    # Repartition small, heavily upsampled sources before the final explode to avoid skew.
    batches_df = sample_copy_counts(rate > _COPIES_PER_ROW).withColumn(
        "first", explode_sequence(F.lit(1), copies, _COPIES_PER_ROW)
    )
    repartitioned_df = batches_df.repartition(num_partitions, "draw", "first")
    high_rate_df = repartitioned_df.withColumn(
        "copy_no",
        explode_sequence(
            batch_start, F.least(copies, batch_start + _COPIES_PER_ROW - 1)
        ),
    ).drop("first")

    # Keys are uniform, so equal-width ranges give balanced partitions without the sampling pass of a global sort.
    keyed_df = low_rate_df.unionByName(high_rate_df).withColumn(
        "shuffle_key", uniform("draw", "copy_no")
    )
    range_partitioned_df = keyed_df.repartitionById(
        num_partitions, (F.col("shuffle_key") * num_partitions).cast("int")
    )
    added_columns = ["rate", "copies", "copy_no", "shuffle_key"]
    input_columns = [
        F.col("doc")[name].alias(name)
        for name in docs_df.columns
        if name.lower() not in added_columns
    ]
    return range_partitioned_df.sortWithinPartitions("shuffle_key").select(
        *input_columns, *added_columns
    )
