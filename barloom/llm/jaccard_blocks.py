"""Verify Jaccard join candidates without materializing a row per pair.

Sets are shuffled in blocks of bounded size, and each task evaluates probes within its own blocks. The first pass
replicates each anchor to all blocks of its neighbourhood, so a near-duplicate cluster of any size merges into one
component at linear cost. The second pass co-locates blocks that still have a candidate pair spanning two components.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm.arrays import lengths_to_offsets, from_lists, owners, concat_ranges
from barloom.llm.frames import checkpoint_with_cleanup, get_shuffle_partitions
from barloom.llm.segments import PartitionScheme
from barloom.operators.components import connected_components
from barloom.operators.joins import join_lookup

# Fixed overhead added to each set's shingle count, which bounds the number of small sets in a block.
_SET_WEIGHT = 128


def _build_bitsets(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Encode each set as a bitset row, with one bit per element that occurs in at least two sets."""
    _, codes, counts = np.unique(elements, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    rows = owners(sizes)[is_shared[codes]]
    bits = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    bitsets = np.zeros((len(sizes), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitsets.ravel(),
        rows * bitsets.shape[1] + bits // 64,
        np.uint64(1) << (bits % 64).astype(np.uint64),
    )
    return bitsets


def _link_sets(table: pa.Table, scheme: PartitionScheme) -> pa.Table:
    """Verify candidate pairs and return a minimal edge list connecting the ``label`` values of matching sets."""
    labels, label_codes = np.unique(table["label"].to_numpy(), return_inverse=True)
    roots = np.arange(len(labels))
    (elements, sizes), (keys, key_counts) = from_lists(table["shingles"]), from_lists(
        table["lists"]
    )
    probes, probe_counts = from_lists(table["probes"])
    if len(labels) > 1 and len(probes):
        bitsets = _build_bitsets(elements, sizes)
        order = np.argsort(keys)
        members = owners(key_counts)[order]
        probe_offsets = lengths_to_offsets(probe_counts)
        starts, ends = (
            np.searchsorted(keys[order], probes, side) for side in ("left", "right")
        )
        for i in np.flatnonzero(probe_counts):
            probe_slice = slice(probe_offsets[i], probe_offsets[i + 1])
            is_candidate = np.zeros(len(sizes), bool)
            is_candidate[
                members[
                    concat_ranges(
                        starts[probe_slice], ends[probe_slice] - starts[probe_slice]
                    )
                ]
            ] = True
            candidates = np.flatnonzero(
                is_candidate & (roots[label_codes] != roots[label_codes[i]])
            )
            overlaps = np.bitwise_count(bitsets[candidates] & bitsets[i]).sum(
                1, dtype=np.int64
            )
            roots_to_merge = roots[
                label_codes[
                    np.append(
                        candidates[
                            scheme.linked(overlaps, sizes[i], sizes[candidates])
                        ],
                        i,
                    )
                ]
            ]
            root_mapping = np.arange(len(labels))
            root_mapping[roots_to_merge] = roots_to_merge.min()
            roots = root_mapping[roots]
    is_non_root = roots != np.arange(len(labels))
    return pa.table({"one": labels[is_non_root], "other": labels[roots[is_non_root]]})


def _link_groups(sets: DataFrame, scheme: PartitionScheme) -> DataFrame:
    """Link matching sets within each ``group`` and return their labels' connected components (``node``, ``root``)."""
    projected = sets.select("group", "label", "shingles", "lists", "probes")
    groups = projected.repartition(get_shuffle_partitions(projected), "group").groupBy(
        "group"
    )
    edges = groups.applyInArrow(
        lambda group: _link_sets(group, scheme), "one long, other long"
    )
    return connected_components(edges, "one", "other")


def _relabel_sets(sets: DataFrame, components: DataFrame) -> DataFrame:
    joined = join_lookup(
        sets, components.withColumnRenamed("node", "label"), ["label"], "left"
    )
    return joined.withColumn("label", F.coalesce("root", "label")).drop("root")


def _with_block_count(sets: DataFrame, family: str, block_shingles: int) -> DataFrame:
    """Add ``parts``, the number of blocks needed for each value of the grouping column ``family``."""
    block_counts = sets.groupBy(family).agg(
        F.ceil(F.sum("weight") / block_shingles).alias("parts")
    )
    return join_lookup(sets, block_counts, [family])


def _block_id(family: str) -> Column:
    return F.xxhash64(family, F.pmod(F.xxhash64("rank"), "parts"))


def _build_second_pass_blocks(sets: DataFrame, block_shingles: int) -> DataFrame:
    """Reassign sets to blocks and add ``load``, the total weight of each block.

    A component that exceeds one block gets dedicated blocks, tagged with its label in ``settled`` because they need no
    comparison with each other.
    """
    with_counts = _with_block_count(
        sets.withColumnRenamed("block", "first_block"), "label", block_shingles
    )
    is_large = F.col("parts") > 1
    blocking_key = F.xxhash64(
        is_large, F.when(is_large, F.col("label")).otherwise(F.col("anchor"))
    )
    keyed_sets = with_counts.withColumns(
        {"family": blocking_key, "settled": F.when(is_large, F.col("label"))}
    ).drop("parts")
    blocks = _with_block_count(keyed_sets, "family", block_shingles).withColumn(
        "block", _block_id("family")
    )
    return blocks.withColumn("load", F.sum("weight").over(Window.partitionBy("block")))


def _find_unresolved_posting_lists(blocks: DataFrame) -> DataFrame:
    """Return per-block entries for the probed posting lists that span multiple components and first-pass blocks."""
    block_info = F.struct("load", "block").alias("place")
    component_key = F.array("settled").alias("side")
    keys = blocks.select(
        "*", F.posexplode(F.concat("probes", "lists")).alias("position", "key")
    )
    is_probe = (F.col("position") < F.size("probes")).alias("probing")
    block_postings = keys.groupBy("key", is_probe, "settled", "load", "block").agg(
        *[F.min(name).alias(f"min_{name}") for name in ("label", "first_block")],
        *[F.max(name).alias(f"max_{name}") for name in ("label", "first_block")],
    )
    is_unresolved = (F.min("min_label") < F.max("max_label")) & (
        F.min("min_first_block") < F.max("max_first_block")
    )
    unresolved_keys = (
        block_postings.groupBy("key")
        .agg((is_unresolved & F.max("probing") & ~F.min("probing")).alias("open"))
        .filter("open")
    )
    return join_lookup(block_postings, unresolved_keys, ["key"], "left_semi").select(
        "key", "probing", component_key, block_info
    )


def _assign_comparison_groups(
    block_postings: DataFrame, block_shingles: int
) -> DataFrame:
    """Return (``group``, ``block``) assignments that co-locate every probe with every member of its posting list.

    In each pair of blocks, the smaller is sent to the larger. The blocks sent to one destination are batched into
    groups of about one block's capacity.
    """
    probes = block_postings.filter("probing").select(
        "key", F.col("side")[0].alias("own"), F.col("place").alias("prober")
    )
    members = block_postings.filter("NOT probing").drop("probing")
    # Join at component level first, so that blocks of the same large component are never paired with each other.
    component_pairs = join_lookup(
        probes, members.select("key", "side").distinct(), ["key"]
    )
    unresolved_pairs = component_pairs.filter(
        F.coalesce(F.col("own") != F.col("side")[0], F.lit(True))
    )
    block_pairs = join_lookup(unresolved_pairs, members, ["key", "side"]).select(
        F.greatest("prober", "place")["block"].alias("host"),
        F.least("prober", "place").alias("guest"),
    )
    cumulative_load = F.sum("guest.load").over(
        Window.partitionBy("host").orderBy("guest")
    )
    groups = block_pairs.distinct().withColumn(
        "group", F.xxhash64("host", F.ceil(cumulative_load / block_shingles))
    )
    return groups.select(
        "group", F.explode(F.array("host", "guest.block")).alias("block")
    ).distinct()


def verified_components(
    sets_with_probes: DataFrame, scheme: PartitionScheme, block_shingles: int
) -> DataFrame:
    """Verify candidates and return each ``node`` with its ``root``, the minimum node in its connected component.

    ``sets_with_probes`` must have the columns ``node``, ``rank``, ``shingles``, ``lists``, ``probes`` and ``anchor``.
    """
    weighted = sets_with_probes.withColumns(
        {"weight": F.size("shingles") + _SET_WEIGHT, "label": F.col("node")}
    )
    sets = _with_block_count(weighted, "anchor", block_shingles).withColumn(
        "block", _block_id("anchor")
    )
    anchor_blocks = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda salt: F.xxhash64("anchor", salt),
    )
    target_blocks = F.when(F.col("rank") == F.col("anchor"), anchor_blocks).otherwise(
        F.array("block")
    )
    first_pass = _link_groups(
        sets.withColumn("group", F.explode(target_blocks)), scheme
    )
    labelled = checkpoint_with_cleanup(
        _relabel_sets(
            sets.select("node", "rank", "label", "anchor", "weight", "block"),
            first_pass,
        )
    )

    blocks = sets_with_probes.join(
        checkpoint_with_cleanup(
            _build_second_pass_blocks(labelled, block_shingles).drop("anchor")
        ),
        ["node", "rank"],
    )
    assignments = _assign_comparison_groups(
        checkpoint_with_cleanup(_find_unresolved_posting_lists(blocks)), block_shingles
    )
    second_pass = _link_groups(join_lookup(blocks, assignments, ["block"]), scheme)
    return _relabel_sets(
        labelled.select("node", "label").distinct(), second_pass
    ).withColumnRenamed("label", "root")
