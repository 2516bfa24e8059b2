"""Extract the main text of web pages using per-host template detection.

Pages are tokenized, and a suffix array over each host's token streams finds long substrings repeated across many
pages. Blocks covered by those substrings are dropped as the site template. Unique text is kept unless its markup
identifies it as a menu, an advert or a comment.

Large hosts are hash-partitioned into shards of bounded size. A substring that occurs in a given fraction of a host's
pages must reach that fraction in at least one shard. The per-shard suffix arrays therefore only generate candidates,
which are then counted over the whole host (the SON algorithm: Savasere, Omiecinski and Navathe, 1995), so the result
doesn't depend on the sharding.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.arrays import lengths_to_offsets, find_sorted, run_sums, window_hashes
from barloom.llm.frames import checkpoint_with_cleanup, get_shuffle_partitions
from barloom.llm.html_blocks import ARTICLE, FURNITURE, Block, Page, find_main_region
from barloom.llm.suffix_array import (
    TokenStream,
    count_pages,
    find_repeated_substrings,
    build_token_stream,
)
from barloom.llm.words import slice_text_batches
from barloom.operators.joins import broadcast_if_small

_HOST_PATTERN = (
    r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*://|//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_SHARD_KEY = ["host", "shard"]
_BLOCKS_TYPE = pa.list_(
    pa.struct(
        {
            "text": pa.string(),
            "zone": pa.int8(),
            "element": pa.int32(),
            "headline": pa.bool_(),
        }
    )
)
_PARSED_SCHEMA = "blocks array<struct<text: string, zone: tinyint, element: int, headline: boolean>>, parents array<int>"
# Regardless of page size, shards hold enough pages that a candidate substring must occur in about this many. If a
# single page were enough, the number of candidates would grow with the size of the host.
_CANDIDATE_PAGE_THRESHOLD = 8
# If template removal would leave less than this fraction of an article, treat it as duplicate content, not a template.
_MIN_REMAINING_FRACTION = 0.25
# Without article markup, fall back to the smallest element containing this fraction of the unique text.
_MAIN_REGION_FRACTION = 0.6


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for classifying a text block as part of its host's template.

    Substrings of ``min_tokens`` tokens (words and block boundaries) must cover ``min_coverage`` of the block's words.
    Each must occur in ``page_share`` of the host's pages, including two with different content. Article text has
    higher thresholds: its substrings must occur in ``article_page_share`` of the pages, and in at least
    ``article_min_pages`` pages.
    """

    min_tokens: int = 8
    min_coverage: float = 0.8
    page_share: float = 0.25
    article_page_share: float = 0.8
    article_min_pages: int = 5


def _host_hash() -> Column:
    """Hash the URL's host. A page without one is treated as its own host."""
    hostname = F.nullif(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit(""))
    return F.xxhash64(hostname, F.when(hostname.isNull(), F.col("page_id")))


def _parse_and_shard_pages(
    pages: DataFrame, shard_bytes: int, min_pages: float
) -> tuple[DataFrame, DataFrame]:
    """Return the parsed pages, partitioned by ``host`` and ``shard``, and the page and shard counts per host."""
    valid_html = F.make_valid_utf8(F.coalesce("html", F.lit("")))
    keyed_pages = pages.select(
        "page_id", "url", valid_html.alias("text"), _host_hash().alias("host")
    )
    host_bytes = F.sum(
        F.octet_length("text") + F.zeroifnull(F.octet_length("url")) + 64
    )
    num_shards = F.ceil(
        F.least(host_bytes / shard_bytes, F.count("*") / min_pages)
    ).alias("shards")
    host_stats = checkpoint_with_cleanup(
        keyed_pages.groupBy("host").agg(F.count("*").alias("pages"), num_shards)
    )
    large_hosts = broadcast_if_small(host_stats.filter("shards > 1").drop("pages"))
    sharded = keyed_pages.join(large_hosts, "host", "left").select(
        "host",
        F.pmod(F.xxhash64("page_id", "url"), F.coalesce("shards", F.lit(1))).alias(
            "shard"
        ),
        "page_id",
        "url",
        F.xxhash64("text").alias("content"),
        "text",
    )

    def parse_batches(batches):
        for batch in slice_text_batches(batches):
            parsed = [Page(source) for source in batch["text"].to_pylist()]
            blocks = pa.array([page.blocks for page in parsed], _BLOCKS_TYPE)
            parents = pa.array([page.parents for page in parsed], pa.list_(pa.int32()))
            yield batch.drop_columns("text").append_column(
                "blocks", blocks
            ).append_column("parents", parents)

    passthrough_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in sharded.dtypes if name != "text"
    )
    return (
        sharded.mapInArrow(
            parse_batches, f"{passthrough_schema}, {_PARSED_SCHEMA}"
        ).repartition(get_shuffle_partitions(pages), *_SHARD_KEY),
        host_stats,
    )


def _tokenize_shard(shard: pa.Table) -> TokenStream:
    blocks = shard["blocks"].combine_chunks()
    return build_token_stream(
        blocks.flatten().field("text"), blocks.value_lengths().to_numpy()
    )


def _find_template_candidates(
    rules: TemplateRules, shard: pa.Table, host: pa.Table
) -> pa.Table:
    """Return hashes of the substrings frequent enough in this shard to be candidates for the host's template."""
    stream = _tokenize_shard(shard)
    total_pages = host["pages"][0].as_py()
    min_support = max(2, int(rules.page_share * total_pages)) * len(shard) / total_pages
    positions = find_repeated_substrings(stream, rules.min_tokens, min_support)
    substring_hashes = window_hashes(stream.tokens, rules.min_tokens)[positions].view(
        np.int64
    )
    return pa.table(
        {
            "host": pa.repeat(host["host"][0], len(positions)),
            "substring": substring_hashes,
        }
    )


def _find_occurrences(
    stream: TokenStream, substrings: pa.Table, rules: TemplateRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return each match's start position in the stream and its index in ``substrings``, which must be sorted."""
    return find_sorted(
        substrings["substring"].to_numpy(),
        window_hashes(stream.tokens, rules.min_tokens).view(np.int64),
    )


def _count_candidate_pages(
    rules: TemplateRules, shard: pa.Table, nominees: pa.Table
) -> pa.Table:
    """Count the pages in this shard that contain each candidate, and find their minimum and maximum content hash."""
    stream, nominees = _tokenize_shard(shard), nominees.sort_by("substring")
    positions, match_indices = _find_occurrences(stream, nominees, rules)
    unique_indices, match_indices = np.unique(match_indices, return_inverse=True)
    content_hashes = shard["content"].to_numpy()[stream.pages[positions]]
    min_hashes, max_hashes = (
        np.full(len(unique_indices), initial)
        for initial in (np.iinfo(np.int64).max, np.iinfo(np.int64).min)
    )
    np.minimum.at(min_hashes, match_indices, content_hashes)
    np.maximum.at(max_hashes, match_indices, content_hashes)
    key_columns = {
        name: nominees[name].take(unique_indices) for name in ("host", "substring")
    }
    return pa.table(
        {
            **key_columns,
            "spread": count_pages(match_indices, stream.pages[positions]),
            "low": min_hashes,
            "high": max_hashes,
        }
    )


def _flag_covered_blocks(
    stream: TokenStream, positions: np.ndarray, rules: TemplateRules
) -> list[bool]:
    """Flag the blocks in which substrings starting at ``positions`` cover at least ``min_coverage`` of the words."""
    covered = np.zeros(len(stream.tokens) + rules.min_tokens, np.int64)
    for offset in range(rules.min_tokens):
        covered[positions + offset] = 1
    covered_words = run_sums(covered[stream.word_places], stream.block_words)
    return (covered_words >= rules.min_coverage * stream.block_words).tolist()


def _select_main_text(
    blocks: list[Block], parents: list[int], coverage_masks: list[list[bool]]
) -> str:
    """Select and join the blocks that make up a page's main text.

    ``coverage_masks`` holds three per-block masks: frequent in the host, present on nearly all of its pages, and
    confirmed as template.
    """
    zone = max((block.zone for block in blocks), default=FURNITURE)
    if zone == FURNITURE:
        return ""
    drop_masks = [*coverage_masks, [False] * len(blocks)]
    strict, lenient = (
        [
            block
            for block, dropped in zip(blocks, mask)
            if block.zone == zone and not dropped
        ]
        for mask in (drop_masks[2:] if zone == ARTICLE else drop_masks[:2])
    )
    strict_chars, lenient_chars = (
        sum(len(block.text) for block in selected) for selected in (strict, lenient)
    )
    selected = (
        strict if strict_chars >= _MIN_REMAINING_FRACTION * lenient_chars else lenient
    )
    return " ".join(
        block.text
        for block in (
            selected
            if zone == ARTICLE
            else find_main_region(selected, parents, _MAIN_REGION_FRACTION)
        )
    )


def _extract_shard_text(
    rules: TemplateRules, shard: pa.Table, template: pa.Table
) -> pa.Table:
    stream, template = _tokenize_shard(shard), template.sort_by("substring")
    positions, match_indices = _find_occurrences(stream, template, rules)
    support, total_pages = (
        template[name].to_numpy()[match_indices] for name in ("spread", "pages")
    )
    is_sitewide = support >= rules.article_page_share * total_pages
    is_confirmed = is_sitewide & (support >= rules.article_min_pages)
    coverage_masks = [
        _flag_covered_blocks(stream, starts, rules)
        for starts in (positions, positions[is_sitewide], positions[is_confirmed])
    ]

    block_lists = shard["blocks"].combine_chunks()
    fields = (
        field.to_numpy(zero_copy_only=False).tolist()
        for field in block_lists.flatten().flatten()
    )
    blocks = list(map(Block, *fields))
    offsets = lengths_to_offsets(block_lists.value_lengths().to_numpy()).tolist()
    texts = [
        _select_main_text(
            blocks[start:end], parents, [mask[start:end] for mask in coverage_masks]
        )
        for start, end, parents in zip(
            offsets, offsets[1:], shard["parents"].to_numpy()
        )
    ]
    return shard.select(["page_id", "url"]).append_column(
        "text", pa.array(texts, pa.string())
    )


def extract_main_text(
    pages: DataFrame, rules: TemplateRules = TemplateRules(), shard_bytes: int = 4 << 20
) -> DataFrame:
    """Extract the main text from each row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``. Character references are decoded, whitespace within a block
    is collapsed, and blocks are joined in document order with a single space. The text is empty if the page has no
    main text or its HTML is null or empty. Pages without a host are classified by markup alone.

    Duplicate rows are preserved, and identical copies of a page don't count as a template. Long pages are not
    truncated. Thresholds are inclusive. Other columns are ignored, and empty input returns no rows. ``shard_bytes``
    controls task size and doesn't affect the result.
    """
    parsed, host_stats = _parse_and_shard_pages(
        pages, shard_bytes, _CANDIDATE_PAGE_THRESHOLD / rules.page_share
    )

    def apply_per_shard(func, host_rows: DataFrame, schema: str) -> DataFrame:
        """Apply ``func`` to each shard, cogrouped with its host's rows. All calls reuse one shuffle of the pages."""
        replicated = host_rows.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
        )
        return (
            parsed.groupBy(*_SHARD_KEY)
            .cogroup(replicated.groupBy(*_SHARD_KEY))
            .applyInArrow(partial(func, rules), schema)
        )

    candidates = (
        apply_per_shard(
            _find_template_candidates, host_stats, "host long, substring long"
        )
        .distinct()
        .join(host_stats, "host")
    )
    shard_counts = apply_per_shard(
        _count_candidate_pages,
        candidates,
        "host long, substring long, spread long, low long, high long",
    )
    has_distinct_pages = (F.min("low") < F.max("high")).alias("varied")
    totals = (
        shard_counts.groupBy("host", "substring")
        .agg(F.sum("spread").alias("spread"), has_distinct_pages)
        .join(host_stats, "host")
    )
    template = totals.filter(
        F.col("varied") & (F.col("spread") >= rules.page_share * F.col("pages"))
    )
    dtypes = dict(parsed.dtypes)
    texts = apply_per_shard(
        _extract_shard_text,
        template,
        f"page_id {dtypes['page_id']}, url {dtypes['url']}, text string",
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))
