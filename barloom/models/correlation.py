"""Exact Pearson correlation of daily returns between symbols, using pairwise-complete observations."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.numbers import to_hundredths
from barloom.models.arrays import flatten_lists, top_k_per_row, lengths
from barloom.models.tiles import score_tiles
from barloom.operators.components import connected_components
from barloom.operators.joins import join_lookup
from barloom.operators.rows import top_n_per_key
from barloom.operators.universe import with_classification
from barloom.schemas import DOUBLE, LONG, STRING, schema
from barloom.workspace import materialize

MIN_COMMON_DAYS = 20

# Sums of integer hundredths are exact, so a constant series has zero variance. Only extreme values need this tolerance.
_RELATIVE_VARIANCE_TOLERANCE = 1e-14

# Element limits for a block's symbol-by-day matrix (16 MB) and for one slice of a tile's scores (2 MB).
_MAX_VALUES_PER_BLOCK = 2 << 20
_MAX_VALUES_PER_SLICE = 1 << 18
_MAX_BLOCK_SIZE = 4096


def _build_return_series(returns: DataFrame) -> DataFrame:
    """Collect each symbol's non-null returns into parallel ``days`` and ``hundredths`` arrays."""
    entry = F.struct(
        F.unix_date("date").alias("day"), to_hundredths("daily_return").alias("value")
    )
    entries = F.collect_list(F.when(F.col("daily_return").isNotNull(), entry))
    series = returns.groupBy("symbol").agg(entries.alias("all"))
    return series.select(
        "symbol", F.col("all.day").alias("days"), F.col("all.value").alias("hundredths")
    )


def _choose_block_size(series: DataFrame) -> int:
    """Return the largest block size within the memory budget. Larger blocks replicate each symbol to fewer tiles."""
    (num_days,) = (
        series.select(F.explode("days").alias("day"))
        .agg(F.count_distinct("day"))
        .first()
    )
    return max(1, min(_MAX_BLOCK_SIZE, _MAX_VALUES_PER_BLOCK // max(num_days, 1)))


def _align_to_calendar(block: pa.Table, calendar: np.ndarray) -> np.ndarray:
    """Build three symbol-by-day matrices for a block: a 0/1 presence mask, the returns and the squared returns."""
    powers = np.zeros((3, len(block), len(calendar)))
    rows = np.repeat(np.arange(len(block)), lengths(block["days"]))
    columns = calendar.searchsorted(flatten_lists(block["days"]))
    powers[:, rows, columns] = (
        flatten_lists(block["hundredths"]).astype(float) ** np.arange(3)[:, None]
    )
    return powers


def _iter_correlations(
    left: pa.Table, right: pa.Table
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the start row, correlations and common-day counts for each slice of ``left`` against all of ``right``.

    A pair scores ``-inf`` if it has too few common days or either series is constant over them. When a block is
    compared with itself, all pairs outside the strict upper triangle also score ``-inf``.
    """
    calendar = np.union1d(flatten_lists(left["days"]), flatten_lists(right["days"]))
    left_powers = _align_to_calendar(left, calendar)
    has_y, y, y_squared = (
        left_powers if right is left else _align_to_calendar(right, calendar)
    )
    slice_size = max(16, _MAX_VALUES_PER_SLICE // len(right))
    for start in range(0, len(left), slice_size):
        has_x, x, x_squared = left_powers[:, start : start + slice_size]
        common_days = has_x @ has_y.T
        sum_x = x @ has_y.T
        sum_y = has_x @ y.T
        squares_x = common_days * (x_squared @ has_y.T)
        squares_y = common_days * (has_x @ y_squared.T)
        scaled_var_x = squares_x - sum_x**2
        scaled_var_y = squares_y - sum_y**2
        is_valid = (common_days >= MIN_COMMON_DAYS) & (
            scaled_var_x > _RELATIVE_VARIANCE_TOLERANCE * squares_x
        )
        is_valid &= scaled_var_y > _RELATIVE_VARIANCE_TOLERANCE * squares_y
        with np.errstate(divide="ignore", invalid="ignore"):
            scores = (common_days * (x @ y.T) - sum_x * sum_y) / np.sqrt(
                scaled_var_x * scaled_var_y
            )
        yield start, np.where(
            np.triu(is_valid, start + 1) if right is left else is_valid, scores, -np.inf
        ), common_days


def _get_tile_symbols(left: pa.Table, right: pa.Table) -> tuple[pa.Table, int]:
    """Return a tile's distinct symbols and the row offset of ``right`` within them."""
    return (left, 0) if right is left else (pa.concat_tables([left, right]), len(left))


def find_industry_peers(
    returns: DataFrame,
    members: DataFrame,
    count: int = 3,
    block_size: int | None = None,
) -> DataFrame:
    """Return the ``count`` most correlated same-industry peers of each symbol that has an industry."""

    def find_top_peers_in_tile(left: pa.Table, right: pa.Table) -> dict:
        (symbols, offset), matches = _get_tile_symbols(left, right), []
        for start, scores, common_days in _iter_correlations(left, right):
            rows, columns = top_k_per_row(scores, count)
            matches.append(
                (
                    start + rows,
                    offset + columns,
                    common_days[rows, columns],
                    scores[rows, columns],
                )
            )
            columns, rows = top_k_per_row(scores.T, count)
            matches.append(
                (
                    offset + columns,
                    start + rows,
                    common_days[rows, columns],
                    scores[rows, columns],
                )
            )
        symbol_idx, peer_idx, common_days, scores = map(np.concatenate, zip(*matches))
        order = np.lexsort((-scores, symbol_idx))
        top_idx = order[
            np.arange(len(order))
            - np.searchsorted(symbol_idx[order], symbol_idx[order])
            < count
        ]
        return {
            "symbol": symbols["symbol"].take(symbol_idx[top_idx]),
            "industry": symbols["cell"].take(symbol_idx[top_idx]),
            "peer": symbols["symbol"].take(peer_idx[top_idx]),
            "common_days": common_days[top_idx].astype(np.int64),
            "correlation": scores[top_idx],
        }

    series = with_classification(
        _build_return_series(returns), members, "industry"
    ).withColumnRenamed("industry", "cell")
    series = materialize(
        series.filter(F.col("cell").isNotNull() & (F.size("days") >= MIN_COMMON_DAYS))
    )
    output_schema = schema(
        symbol=STRING,
        industry=STRING,
        peer=STRING,
        common_days=LONG,
        correlation=DOUBLE,
    )
    candidates = score_tiles(
        series,
        find_top_peers_in_tile,
        output_schema,
        block_size or _choose_block_size(series),
    )
    peers = top_n_per_key(
        candidates, ["symbol"], [F.desc("correlation"), F.col("peer")], count
    )
    return peers.select(
        "symbol", "place", "industry", "peer", "common_days", "correlation"
    )


def _label_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each of a tile's nodes ``0 .. num_nodes - 1`` with the smallest node in its connected component."""
    labels = np.arange(num_nodes)
    while not np.array_equal(src_labels := labels[src], dst_labels := labels[dst]):
        np.minimum.at(
            labels,
            np.maximum(src_labels, dst_labels),
            np.minimum(src_labels, dst_labels),
        )
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels
    return labels


def comovement_groups(
    returns: DataFrame, threshold: float = 0.7, block_size: int | None = None
) -> DataFrame:
    """Assign every symbol to a connected component, linking pairs whose correlation is at least ``threshold``.

    Each tile emits one row per linked symbol, with its degree and its component's representative within the tile.
    This preserves connectivity while keeping the output linear, not quadratic, in the number of correlated symbols.
    """

    def find_components_in_tile(left: pa.Table, right: pa.Table) -> dict:
        members, offset = _get_tile_symbols(left, right)
        nodes = np.arange(len(members))
        labels = nodes
        degrees = np.zeros(len(members), np.int64)
        for start, scores, _ in _iter_correlations(left, right):
            rows, columns = np.nonzero(scores >= threshold)
            degrees += np.bincount(
                np.append(start + rows, offset + columns), minlength=len(nodes)
            )
            labels = _label_components(
                np.append(nodes, start + rows),
                np.append(labels, offset + columns),
                len(nodes),
            )
        symbols = members["symbol"]
        linked = np.flatnonzero(degrees)
        return {
            "symbol": symbols.take(linked),
            "connected_to": symbols.take(labels[linked]),
            "links": degrees[linked],
        }

    series = materialize(_build_return_series(returns).withColumn("cell", F.lit(0)))
    eligible = series.filter(F.size("days") >= MIN_COMMON_DAYS)
    output_schema = schema(symbol=STRING, connected_to=STRING, links=LONG)
    edges = materialize(
        score_tiles(
            eligible,
            find_components_in_tile,
            output_schema,
            block_size or _choose_block_size(eligible),
        )
    )
    roots = connected_components(edges, "symbol", "connected_to").withColumnRenamed(
        "node", "symbol"
    )
    non_root_counts = roots.groupBy(F.col("root").alias("group_symbol")).agg(
        F.count("*").alias("others")
    )
    grouped = (
        series.join(
            edges.groupBy("symbol").agg(F.sum("links").alias("links")), "symbol", "left"
        )
        .join(roots, "symbol", "left")
        .withColumn("group_symbol", F.coalesce("root", "symbol"))
    )
    return join_lookup(grouped, non_root_counts, ["group_symbol"], "left").select(
        "symbol",
        "group_symbol",
        (F.zeroifnull("others") + 1).alias("group_size"),
        F.zeroifnull("links").alias("links"),
    )
