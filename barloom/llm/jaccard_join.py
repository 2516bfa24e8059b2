"""Exact Jaccard self-join of documents on word shingles, using the pigeonhole principle over hashed segments.

1. Deduplicate documents with identical shingle sets into one node.
2. Count the segment subsets of all sets. A set with enough unique subsets has a zero-cost probe allocation, which
   proves that it has no match. Most sets are pruned here, so their shingles are never shuffled.
3. Index the remaining sets by their subsets and one-deletion neighbourhoods. Each set probes the shortest posting
   lists that together guarantee no match is missed.
4. Verify the candidates in those lists and merge matching nodes into connected components (``jaccard_blocks``).

Shingles are compared as 64-bit hashes, and whole sets as 128-bit hashes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm.arrays import (
    from_lists,
    owners,
    concat_ranges,
    slice_by_size,
    to_list_array,
)
from barloom.llm.frames import checkpoint_with_cleanup, get_shuffle_partitions
from barloom.llm.jaccard_blocks import verified_components
from barloom.llm.segments import PartitionScheme, PackedSets, build_shingle_sets
from barloom.llm.words import map_texts, slice_text_batches
from barloom.operators.components import connected_components
from barloom.operators.joins import broadcast_if_small, join_lookup

_SHINGLES_PER_SLICE = 1 << 16


def _summarize_sets(
    texts: DataFrame, shingle_words: int, scheme: PartitionScheme
) -> DataFrame:
    """Compute each row's shingle count, set fingerprint and required number of probes (``proof``) per band."""

    def summarize_batches(batches):
        for batch in slice_text_batches(batches):
            sets = build_shingle_sets(batch["text"], shingle_words)
            set_indices, bands = scheme.entries(sets.sizes)
            required_probes = scheme.proof_against_all(sets.sizes[set_indices], bands)
            list_columns = (
                to_list_array(values, np.bincount(set_indices, minlength=len(batch)))
                for values in (bands, required_probes)
            )
            columns = [batch["doc_id"], sets.sizes, *sets.fingerprints(), *list_columns]
            yield pa.record_batch(
                columns, ["doc_id", "n_shingles", "print", "check", "band", "proof"]
            )

    schema = "doc_id long, n_shingles long, print long, check long, band array<long>, proof array<long>"
    return texts.mapInArrow(summarize_batches, schema)


def _find_candidate_nodes(
    texts: DataFrame, nodes: DataFrame, shingle_words: int, scheme: PartitionScheme
) -> DataFrame:
    """Return each ``node`` that may have a match, with ``privacy``, its lowest ratio of unique subsets to ``proof``."""

    def emit_subsets(batches):
        for batch in slice_text_batches(batches):
            sets = build_shingle_sets(batch["text"], shingle_words)
            segmented = scheme.cut(sets)
            entry_ids = sets.fingerprints()[0][segmented.owners] ^ segmented.bands
            yield pa.record_batch(
                {
                    "key": segmented.subsets,
                    "entry": np.repeat(entry_ids, segmented.segments),
                }
            )

    entries_by_key = texts.mapInArrow(emit_subsets, "key long, entry long").groupBy(
        "key"
    )
    entries_by_key = entries_by_key.agg(
        F.min("entry").alias("entry"), F.max("entry").alias("last")
    )
    unique_counts = (
        entries_by_key.filter(F.col("entry") == F.col("last"))
        .groupBy("entry")
        .agg(F.count("*").alias("private"))
    )
    entries = nodes.select("node", "print", F.inline(F.arrays_zip("band", "proof")))
    with_counts = entries.withColumn(
        "entry", F.col("print").bitwiseXOR(F.col("band"))
    ).join(unique_counts, "entry", "left")
    uniqueness = F.zeroifnull("private") / F.col("proof")
    return (
        with_counts.filter(uniqueness < 1)
        .groupBy("node")
        .agg(F.min(uniqueness).alias("privacy"))
    )


def _build_ranked_sets(
    texts: DataFrame, candidate_nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Return ``node``, ``shingles`` and a ``rank`` that identifies each set and sorts the least unique sets first."""

    def compute_shingles(batch: pa.Array) -> pa.Array:
        sets = build_shingle_sets(batch, shingle_words)
        return to_list_array(sets.elements.view(np.int64), sets.sizes)

    candidate_texts = (
        texts.withColumnRenamed("doc_id", "node")
        .join(broadcast_if_small(candidate_nodes), "node")
        .distinct()
    )
    rank = F.shiftleft(F.floor(F.col("privacy") * 128), 56) + F.shiftrightunsigned(
        F.xxhash64("node", "text"), 8
    )
    return candidate_texts.select(
        "node",
        rank.alias("rank"),
        map_texts(compute_shingles, "array<long>").alias("shingles"),
    )


def _build_postings(sets: DataFrame, scheme: PartitionScheme) -> DataFrame:
    """Build one posting per subset and deletion of each set. ``spare`` is the number of lookups the set can skip."""

    def emit_slice_postings(batch: pa.RecordBatch):
        elements, sizes = from_lists(batch["shingles"])
        segmented = scheme.cut(PackedSets(elements.view(np.uint64), sizes))
        entry_columns = {
            "node": batch["node"].to_numpy()[segmented.owners],
            "rank": batch["rank"].to_numpy()[segmented.owners],
            "band": segmented.bands,
            "spare": 2 * segmented.segments
            - scheme.proof_against_smaller(sizes[segmented.owners], segmented.bands),
            "indexed": scheme.is_home(sizes[segmented.owners], segmented.bands),
        }
        subsets = pa.record_batch(entry_columns).take(owners(segmented.segments))
        subsets = subsets.append_column(
            "segment", pa.array(concat_ranges(0, segmented.segments))
        )
        for rows, keys, is_deletion in (
            (subsets, segmented.subsets, False),
            (subsets.take(segmented.homes), segmented.deletions, True),
        ):
            yield rows.append_column("key", pa.array(keys)).append_column(
                "deleted", pa.repeat(is_deletion, len(keys))
            )

    def emit_postings(batches):
        for batch in batches:
            for span in slice_by_size(
                batch["shingles"].value_lengths().to_numpy(), _SHINGLES_PER_SLICE
            ):
                yield from emit_slice_postings(batch.slice(*span))

    schema = "node long, rank long, band long, spare long, indexed boolean, segment long, key long, deleted boolean"
    return sets.mapInArrow(emit_postings, schema)


def _allocate_probes(postings: DataFrame) -> DataFrame:
    """Return each set's posting lists (``lists``), the lists to look up (``probes``) and its neighbourhood ``anchor``.

    Subset posting lists use the subset's key, and deletion posting lists use its bitwise complement. The anchor is the
    rank that is most often the minimum in a set's lists.
    """
    key, is_deletion = F.col("key"), F.col("deleted")
    key_stats = postings.groupBy("key").agg(
        F.count_if(~is_deletion).alias("subsets"),
        F.count_if(is_deletion).alias("deletions"),
        F.min(F.when(~is_deletion, F.col("rank"))).alias("leader"),
    )
    shared_keys = key_stats.filter(
        (F.col("subsets") > 0) & (F.col("subsets") + F.col("deletions") > 1)
    )
    shared_postings = join_lookup(
        postings, checkpoint_with_cleanup(shared_keys), ["key"]
    ).repartition(get_shuffle_partitions(postings), "node")

    # A segment's first lookup finds identical subsets. The second finds subsets that differ by one element.
    has_exact_match = ~is_deletion & (F.col("subsets") > 1)
    near_key = F.when(is_deletion, key).when(F.col("deletions") > 0, F.bitwise_not(key))
    segments = shared_postings.groupBy("node", "rank", "band", "spare", "segment").agg(
        F.sum(F.when(has_exact_match, F.col("subsets") - 1).otherwise(0)).alias(
            "equal_cost"
        ),
        F.sum(
            F.when(is_deletion, F.col("subsets")).otherwise(F.col("deletions"))
        ).alias("near_cost"),
        F.collect_list(F.when(has_exact_match, key)).alias("equal_keys"),
        F.collect_list(near_key).alias("near_keys"),
        F.collect_list(
            F.when(
                F.col("indexed"), F.when(is_deletion, F.bitwise_not(key)).otherwise(key)
            )
        ).alias("lists"),
        F.min(F.when(has_exact_match, F.col("leader"))).alias("leader"),
    )
    # The second lookup is only valid together with the first, so it must never rank as the cheaper one.
    lookups = segments.withColumn("second", F.explode(F.lit([False, True])))
    is_near_lookup = F.col("second")
    cost = F.when(is_near_lookup, F.greatest("equal_cost", "near_cost")).otherwise(
        F.col("equal_cost")
    )
    cost_desc_window = Window.partitionBy("node", "rank", "band").orderBy(
        cost.desc(), is_near_lookup.desc(), "segment"
    )
    ranked = lookups.withColumn(
        "made", F.row_number().over(cost_desc_window) > F.col("spare")
    )
    probe_keys = F.when(
        F.col("made"),
        F.when(is_near_lookup, F.col("near_keys")).otherwise(F.col("equal_keys")),
    )
    return ranked.groupBy("node", "rank").agg(
        F.flatten(F.collect_list(F.when(is_near_lookup, F.col("lists")))).alias(
            "lists"
        ),
        F.flatten(F.collect_list(probe_keys)).alias("probes"),
        F.coalesce(F.mode("leader", deterministic=True), "rank").alias("anchor"),
    )


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 1 << 18,
) -> DataFrame:
    """Cluster ``docs`` (integer ``doc_id``, ``text``) by linking pairs with Jaccard similarity >= ``threshold``.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in the connected component, for each row.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle. Null or blank texts have no shingles and never match. Rows with a null id never match and
    get a null component. Rows sharing an id are treated as one document, which can match on any of its texts. Long
    texts are not truncated. Other columns are ignored, and empty input returns no rows. ``block_shingles`` controls
    the size of the verification tasks and doesn't affect the result.
    """
    scheme = PartitionScheme(threshold)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    summaries = checkpoint_with_cleanup(_summarize_sets(texts, shingle_words, scheme))
    valid_summaries = summaries.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    nodes = checkpoint_with_cleanup(
        valid_summaries.groupBy("print", "check", "band", "proof").agg(
            F.min("doc_id").alias("node")
        )
    )

    candidate_nodes = checkpoint_with_cleanup(
        _find_candidate_nodes(texts, nodes, shingle_words, scheme)
    )
    sets = checkpoint_with_cleanup(
        _build_ranked_sets(texts, candidate_nodes, shingle_words)
    )
    sets_with_probes = checkpoint_with_cleanup(
        sets.join(_allocate_probes(_build_postings(sets, scheme)), ["node", "rank"])
    )
    roots = verified_components(sets_with_probes, scheme, block_shingles)

    fingerprint_roots = nodes.join(roots, "node", "left").select(
        "print", "check", F.coalesce("root", "node").alias("root")
    )
    # These edges already form star graphs, unless rows sharing an id have texts in different components.
    components = connected_components(
        join_lookup(valid_summaries, fingerprint_roots, ["print", "check"]),
        "doc_id",
        "root",
    )
    labelled = join_lookup(
        summaries, components.withColumnRenamed("node", "doc_id"), ["doc_id"], "left"
    )
    return labelled.select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the lowest id in each ``jaccard_components`` cluster, with all columns unchanged.

    If several rows share that id, only one is kept. Rows with a null id belong to no cluster and are all kept.
    """
    components = jaccard_components(docs, shingle_words, threshold).filter(
        F.col("doc_id").isNotNull()
    )
    id_counts = components.groupBy(
        "doc_id", (F.col("doc_id") == F.col("component_id")).alias("kept")
    ).count()
    duplicate_ids = checkpoint_with_cleanup(
        id_counts.filter(~F.col("kept") | (F.col("count") > 1))
    )
    packed = docs.select("doc_id", F.struct("*").alias("doc"))
    single_row_docs = packed.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    multi_row_docs = packed.join(
        broadcast_if_small(duplicate_ids.filter("kept").select("doc_id")), "doc_id"
    )
    deduplicated = multi_row_docs.groupBy("doc_id").agg(
        F.min_by("doc", F.xxhash64(F.to_json("doc"))).alias("doc")
    )
    return single_row_docs.unionByName(deduplicated).select("doc.*")
