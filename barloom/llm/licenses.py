"""License detection using MinHash LSH candidate retrieval and exact verification, in pure Spark SQL.

A license notice is a small part of a document, so whole-document similarity is not useful. Documents are split into
overlapping windows of word shingles, and templates into chunks short enough that every occurrence fits in one window.
A template becomes a candidate when one of its chunks shares an LSH band with a window. A candidate matches if the
document contains enough of the template's shingles.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barloom.llm.frames import checkpoint_with_cleanup, row_key
from barloom.llm.license_templates import get_common_templates
from barloom.operators.joins import broadcast_if_small, join_lookup

_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ScanSettings:
    """Scan parameters: ``shingle_words`` words per shingle, ``2 * stride`` shingles per window, ``hashes`` MinHashes.

    A template matches if a document contains at least ``min_containment`` of its shingles. Bands are sized so that a
    chunk with that fraction present in one window is missed with probability at most ``max_miss_chance``.
    """

    shingle_words: int = 3
    stride: int = 4
    hashes: int = 64
    min_containment: float = 0.8
    max_miss_chance: float = 1e-3

    @property
    def piece_size(self) -> int:
        """The chunk size: the longest shingle sequence that fits in one window at any offset."""
        return self.stride + 1

    def miss_chance(self, chunk_size: int, rows_per_band: int) -> float:
        """Return the worst-case probability that no LSH band collides for a chunk of ``chunk_size`` shingles."""
        min_overlap = math.ceil(self.min_containment * chunk_size - _ROUNDING_TOLERANCE)
        similarity = min_overlap / (2 * self.stride + chunk_size - min_overlap)
        return (1 - similarity**rows_per_band) ** (self.hashes // rows_per_band)

    def band_rows(self, chunk_size: int) -> int:
        """Return the largest band size that satisfies ``max_miss_chance``, which minimizes false positives."""
        valid_band_sizes = [
            rows
            for rows in range(1, self.hashes + 1)
            if self.miss_chance(chunk_size, rows) <= self.max_miss_chance
        ]
        if not valid_band_sizes:
            raise ValueError(
                f"{self.hashes} hashes are too few for a miss chance of {self.max_miss_chance}"
            )
        return max(valid_band_sizes)


def default_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as a DataFrame with ``license`` and ``text`` columns."""
    template_structs = [
        F.struct(F.lit(name).alias("license"), F.lit(text).alias("text"))
        for name, text in get_common_templates()
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*template_structs)))


def _explode_shingles(texts_df: DataFrame, shingle_words: int) -> DataFrame:
    """Explode ``text`` into one row per ``shingle`` with its zero-based ``position``, keeping the other columns."""
    words_df = texts_df.withColumn(
        "words", F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]++"), 0)
    )
    last_position = F.size("words") - shingle_words
    positions_df = words_df.withColumn(
        "position",
        F.explode(F.when(last_position >= 0, F.sequence(F.lit(0), last_position))),
    )
    shingle = F.concat_ws(
        " ",
        *(
            F.get("words", F.col("position") + offset)
            for offset in range(shingle_words)
        ),
    )
    return positions_df.withColumn("shingle", shingle).drop("text", "words")


def _minhash_signature(settings: ScanSettings) -> Column:
    """Build an aggregate expression for the MinHash signature of a group's shingles."""
    return F.array(
        *(F.min(F.xxhash64("shingle", F.lit(seed))) for seed in range(settings.hashes))
    ).alias("signature")


def _explode_lsh_bands(signatures_df: DataFrame) -> DataFrame:
    """Explode each ``signature`` into one row per LSH ``band`` of ``rows`` hashes."""
    band_starts = F.sequence(F.lit(1), F.size("signature") - F.col("rows") + 1, "rows")
    band_hash = F.xxhash64("start", F.slice("signature", F.col("start"), F.col("rows")))
    return signatures_df.withColumn("start", F.explode(band_starts)).withColumn(
        "band", band_hash
    )


def _find_candidate_pairs(
    doc_shingles_df: DataFrame, template_shingles_df: DataFrame, settings: ScanSettings
) -> DataFrame:
    """Return the (``row_key``, ``template``) pairs where a document window and a template chunk share an LSH band."""
    band_rows_by_size = [
        settings.band_rows(size) for size in range(1, settings.piece_size + 1)
    ]
    grouped_chunks = template_shingles_df.groupBy(
        "template", F.floor(F.col("position") / settings.piece_size)
    )
    rows_per_band = F.element_at(
        F.lit(band_rows_by_size), F.size(F.collect_set("shingle"))
    ).alias("rows")
    lsh_index_df = broadcast_if_small(
        _explode_lsh_bands(
            grouped_chunks.agg(_minhash_signature(settings), rows_per_band)
        )
        .select("band", "template")
        .distinct()
    )

    stride_index = F.floor(F.col("position") / settings.stride)
    grouped_windows = doc_shingles_df.withColumn(
        "window", F.explode(F.array(stride_index - 1, stride_index))
    ).groupBy("row_key", "window")
    signatures_df = grouped_windows.agg(_minhash_signature(settings)).withColumn(
        "rows", F.explode(F.lit(sorted(set(band_rows_by_size))))
    )
    return (
        _explode_lsh_bands(signatures_df)
        .join(lsh_index_df, "band")
        .select("row_key", "template")
        .distinct()
    )


def _match_templates(
    docs_df: DataFrame, templates_df: DataFrame, settings: ScanSettings
) -> DataFrame:
    """Return ``row_key``, ``license`` and ``containment`` for each template that matches a document."""
    keyed_templates_df = (
        templates_df.select("license", "text")
        .dropna()
        .distinct()
        .withColumn("template", F.xxhash64("*"))
    )
    template_shingles_df = checkpoint_with_cleanup(
        _explode_shingles(keyed_templates_df, settings.shingle_words)
    )
    template_sets_df = (
        template_shingles_df.drop("position")
        .distinct()
        .withColumn("size", F.count("*").over(Window.partitionBy("template")))
    )

    # Shingles that appear in no template don't affect containment. Dropping them can only raise a window's similarity
    # to a chunk, and leaves most windows empty. All later steps are per document, so they share one shuffle.
    all_shingles_df = _explode_shingles(
        docs_df.select(row_key().alias("row_key"), "text"), settings.shingle_words
    )
    vocabulary_df = broadcast_if_small(
        template_shingles_df.select("shingle").distinct()
    )
    doc_shingles_df = checkpoint_with_cleanup(
        all_shingles_df.join(vocabulary_df, "shingle", "left_semi").distinct()
    ).repartition("row_key")

    shared_shingles_df = (
        doc_shingles_df.select("row_key", "shingle")
        .distinct()
        .join(broadcast_if_small(template_sets_df), "shingle")
    )
    candidates_df = (
        _find_candidate_pairs(doc_shingles_df, template_shingles_df, settings)
        .groupBy("row_key")
        .agg(F.collect_set("template").alias("hits"))
    )
    candidate_shingles_df = shared_shingles_df.join(candidates_df, "row_key").filter(
        F.array_contains("hits", F.col("template"))
    )
    overlap_df = candidate_shingles_df.withColumn(
        "shared", F.count("*").over(Window.partitionBy("row_key", "template"))
    )
    containment = F.col("shared") / F.col("size")
    verified_df = overlap_df.filter(containment >= settings.min_containment)

    # Related licenses differ by only a few words, so attribute each shingle to the highest-scoring template. The score
    # rewards matched shingles and penalizes missing ones.
    match_score = F.col("shared") - 2 * (F.col("size") - F.col("shared"))
    attributed_df = verified_df.withColumn(
        "won",
        match_score
        == F.max(match_score).over(Window.partitionBy("row_key", "shingle")),
    )
    match_stats_df = attributed_df.groupBy("row_key", "template", "license").agg(
        F.max(containment).alias("containment"),
        F.avg(F.col("won").cast("int")).alias("won"),
    )
    return match_stats_df.filter(
        (F.col("won") > 0.5) | (F.col("won") > 0) & (F.col("containment") == 1)
    )


def scan_licenses(
    docs_df: DataFrame,
    templates_df: DataFrame | None = None,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Scan ``docs_df`` (``doc_id``, ``text``) for the license notices in ``templates_df`` (``license``, ``text``).

    Returns one row per input row with ``doc_id``, ``n_licenses``, ``licenses`` (sorted, comma-separated), and the
    ``license`` with the highest ``containment``, with ties broken by name. Matching ignores case and punctuation. A
    match is suppressed if a better one covers its shingles, e.g. version 3 of a notice suppresses a near match of
    version 2.

    Null or empty texts have no license. Templates with a null field or fewer words than a shingle never match. Texts
    are never truncated, and rows with null or duplicate ids are scanned independently. Other columns are ignored.
    Empty input produces empty output.
    """
    templates_df = (
        default_templates(docs_df.sparkSession)
        if templates_df is None
        else templates_df
    )
    ranked_match = F.struct(
        (-F.col("containment")).alias("rank"), "license", "containment"
    )
    matches_by_doc = _match_templates(docs_df, templates_df, settings).groupBy(
        "row_key"
    )
    matches_by_doc = matches_by_doc.agg(
        F.sort_array(F.collect_set("license")).alias("licenses"),
        F.min(ranked_match).alias("best"),
    )
    return join_lookup(
        docs_df.select("doc_id", row_key().alias("row_key")),
        matches_by_doc,
        ["row_key"],
        "left",
    ).select(
        "doc_id",
        F.zeroifnull(F.array_size("licenses")).alias("n_licenses"),
        F.concat_ws(",", "licenses").alias("licenses"),
        "best.license",
        F.zeroifnull("best.containment").alias("containment"),
    )
