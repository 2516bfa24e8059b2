"""Process a batch of dashboard requests in a single pass over the bars.

Daily metrics are computed once. Every subsequent join matches at most one row per input row, so a frequently requested
symbol, or a request for the whole market, results in a skewed join that Spark can split.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.numbers import to_hundredths
from barloom.functions.text import is_blank, typed_symbols
from barloom.operators.bars import daily_bar_counts
from barloom.operators.daily import SYMBOL_DAY_KEY, daily_returns, daily_volatility
from barloom.operators.heatmaps import colour_scale
from barloom.operators.joins import join_lookup
from barloom.operators.rows import distinct_dates_array, with_group_row_number
from barloom.operators.universe import with_tile_sector
from barloom.workspace import materialize

# Number of shards used to join the default list to blank requests, so that no task has to hold the entire list.
_LIST_SHARDS = 64


def is_returns_request() -> Column:
    """Return whether a request is for the returns heatmap. Any other type, including null, means volatility."""
    return F.col("heatmap_type").eqNullSafe("returns")


def explode_requested_symbols(
    requests: DataFrame, default_members: DataFrame
) -> DataFrame:
    """Explode ``symbols_raw`` into one row per distinct ``symbol``. Blank requests fall back to the default list."""
    request_columns = [name for name in requests.columns if name != "symbols_raw"]
    explicit_symbols = requests.select(
        *request_columns, F.explode(typed_symbols("symbols_raw")).alias("symbol")
    )
    default_symbols = (
        default_members.select("symbol")
        .distinct()
        .withColumn("shard", F.pmod(F.hash("symbol"), _LIST_SHARDS))
    )
    shards = F.explode(F.sequence(F.lit(0), F.lit(_LIST_SHARDS - 1)))
    blank_requests = requests.filter(is_blank("symbols_raw")).select(
        *request_columns, shards.alias("shard")
    )
    return explicit_symbols.unionByName(
        blank_requests.join(default_symbols, "shard").drop("shard")
    )


def sum_over_request_ranges(
    requests: DataFrame, default_members: DataFrame, daily_metrics: DataFrame
) -> DataFrame:
    """Sum the integer columns of ``daily_metrics`` over each request's date range, per request and symbol.

    Each sum is the difference of two running totals, so its cost is independent of the length of the range.
    """
    metric_columns = [
        name for name in daily_metrics.columns if name not in SYMBOL_DAY_KEY
    ]
    daily_metrics = materialize(daily_metrics)
    calendar = distinct_dates_array(daily_metrics)

    window = Window.partitionBy("symbol").orderBy("day_no")
    valid_through = F.coalesce(F.lead("day_no").over(window) - 1, "last_day_no")
    running_totals = (
        daily_metrics.withColumns(
            {
                "day_no": F.array_position(calendar, F.col("date")),
                "last_day_no": F.size(calendar),
            }
        )
        .withColumn(
            "totals",
            F.struct(
                *[F.sum(name).over(window).alias(name) for name in metric_columns]
            ),
        )
        .withColumn("holds_on", F.sequence("day_no", valid_through))
        .select("symbol", F.explode("holds_on").alias("day_no"), "totals")
    )

    start = F.col("start_date")
    end = F.col("end_date")
    ranges = requests.withColumn("calendar", calendar).select(
        "request_id",
        "symbols_raw",
        F.when(start <= end, F.size(F.filter("calendar", lambda day: day < start)))
        .cast("long")
        .alias("days_before"),
        F.when(start <= end, F.size(F.filter("calendar", lambda day: day <= end)))
        .cast("long")
        .alias("days_through"),
    )
    symbol_ranges = explode_requested_symbols(ranges, default_members)
    for bound in ("before", "through"):
        join_key = ["symbol", f"days_{bound}"]
        symbol_ranges = join_lookup(
            symbol_ranges, running_totals.toDF(*join_key, bound), join_key, "left"
        )
    sums = [
        (F.zeroifnull(f"through.{name}") - F.zeroifnull(f"before.{name}")).alias(name)
        for name in metric_columns
    ]
    return symbol_ranges.select("request_id", "symbol", *sums)


def requested_bar_counts(
    requests: DataFrame, default_members: DataFrame, rows: DataFrame
) -> DataFrame:
    """Return ``bar_count`` per request and symbol, including unknown symbols."""
    return sum_over_request_ranges(requests, default_members, daily_bar_counts(rows))


def requested_return_tiles(
    requests: DataFrame, default_members: DataFrame, rows: DataFrame
) -> DataFrame:
    """Build the tiles for each returns heatmap request, with a separate colour scale per request."""
    daily_metrics = daily_returns(rows).select(
        *SYMBOL_DAY_KEY,
        F.lit(1).alias("traded_days"),
        F.col("daily_return").isNotNull().cast("int").alias("return_days"),
        to_hundredths("daily_return").cast("decimal(38,0)").alias("hundredths"),
    )
    avg_return = F.try_divide(
        F.col("hundredths").cast("double"), 100 * F.col("return_days")
    )
    tiles = materialize(
        sum_over_request_ranges(
            requests.filter(is_returns_request()), default_members, daily_metrics
        )
        .filter(F.col("traded_days") > 0)
        .select("request_id", "symbol", avg_return.alias("avg_return"))
    )
    tiles_with_scale = join_lookup(
        tiles, tiles.groupBy("request_id").agg(colour_scale()), ["request_id"]
    )
    return with_tile_sector(tiles_with_scale, default_members).select(
        "request_id", "symbol", "avg_return", "sector", "max_abs"
    )


def requested_volatility_cells(
    requests: DataFrame, default_members: DataFrame, rows: DataFrame
) -> DataFrame:
    """Build the populated cells for each volatility grid request, with their row and column numbers in that grid."""
    history = F.collect_list(F.struct("date", "volatility")).alias("history")
    histories = daily_volatility(rows).groupBy("symbol").agg(history)
    cells_in_range = F.filter(
        "history",
        lambda cell: cell["date"].between(F.col("start_date"), F.col("end_date")),
    )
    grid_rows = (
        join_lookup(
            explode_requested_symbols(
                requests.filter(~is_returns_request()), default_members
            ),
            histories,
            ["symbol"],
        )
        .select("request_id", "symbol", cells_in_range.alias("cells"))
        .filter(F.size("cells") > 0)
    )
    grid_rows = with_group_row_number(grid_rows, "request_id", "symbol", "row_no")
    dates = grid_rows.select("request_id", F.explode("cells.date").alias("date"))
    grid_columns = dates.groupBy("request_id").agg(
        F.sort_array(F.collect_set("date")).alias("dates")
    )
    return (
        join_lookup(grid_rows, grid_columns, ["request_id"])
        .select("request_id", "symbol", F.inline("cells"), "row_no", "dates")
        .withColumn("column_no", F.array_position("dates", F.col("date")).cast("int"))
        .drop("dates")
    )
