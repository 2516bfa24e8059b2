"""Blockwise all-pairs comparison of symbols.

Symbol pairs are never materialized as rows. Each task scores a tile (two blocks of bounded size) with matrix products
and emits only a few rows per symbol. A cell (comparison group) with many symbols is split into more tiles.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.operators.joins import broadcast_if_small, join_lookup

TileScorer = Callable[[pa.Table, pa.Table], dict]


def score_tiles(
    symbols: DataFrame, scorer: TileScorer, output_schema: StructType, block_size: int
) -> DataFrame:
    """Call ``scorer(left, right)`` once per unordered pair of blocks in a ``cell``, including each block with itself.

    ``symbols`` must contain ``cell``, ``symbol`` and any columns the scorer needs, and is scanned twice. Blocks hold
    ``block_size`` symbols on average, and each is packed into a single row before being shuffled to its tiles. The
    scorer returns a dict of arrays keyed by the field names of ``output_schema``.
    """
    block_counts = broadcast_if_small(
        symbols.groupBy("cell").agg(F.ceil(F.count("*") / block_size).alias("blocks"))
    )
    bucketed = join_lookup(symbols, block_counts, ["cell"]).withColumn(
        "block", F.pmod(F.xxhash64("symbol"), "blocks")
    )
    packed = bucketed.groupBy("cell", "block", "blocks").agg(
        F.collect_list(F.struct(*symbols.columns)).alias("members")
    )
    replicated = packed.withColumn(
        "facing", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    tiles = replicated.select(
        "cell", F.array_sort(F.array("block", "facing")).alias("tile"), "members"
    )
    arrow_schema = to_arrow_schema(output_schema)

    def score_tile(tile: pa.Table) -> pa.Table:
        # Hashing can leave a block empty.
        if len(tile) < len(set(tile["tile"][0].as_py())):
            return arrow_schema.empty_table()
        blocks = [
            pa.Table.from_struct_array(members.values) for members in tile["members"]
        ]
        return pa.Table.from_pydict(scorer(blocks[0], blocks[-1]), arrow_schema)

    # Tiles are CPU-intensive for their size, so repartition across all cores to prevent size-based coalescing.
    num_partitions = symbols.sparkSession.sparkContext.defaultParallelism
    return (
        tiles.repartition(num_partitions, "cell", "tile")
        .groupBy("cell", "tile")
        .applyInArrow(score_tile, output_schema)
    )
