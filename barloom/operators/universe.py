"""Index constituents and their company, sector and industry metadata."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.text import is_blank, typed_symbols
from barloom.market import UNCLASSIFIED
from barloom.operators.joins import join_lookup
from barloom.operators.rows import last_by_position

# User-entered symbols: a comma-separated string, or a sequence of its items.
SymbolInput = str | Sequence[str] | None


def get_index_members(constituents: DataFrame, list_name: str) -> DataFrame:
    """Return the rows of one index list that have a non-null symbol. Symbols are not deduplicated."""
    return constituents.filter(
        (F.col("list_name") == list_name) & F.col("symbol").isNotNull()
    )


def symbol_metadata(constituents: DataFrame) -> DataFrame:
    """Return the company, sector and industry from each symbol's last row in each index list.

    Defaults apply only to columns missing from the source file. Empty values in existing columns stay null.
    """

    def column_or_default(header: str, column: str, default: Column) -> Column:
        return F.when(
            F.array_contains("file_columns", header), F.col(column)
        ).otherwise(default)

    sector = column_or_default("Sector", "sector", F.lit(UNCLASSIFIED))
    metadata = constituents.filter(F.col("symbol").isNotNull()).withColumns(
        {
            "company": column_or_default(
                "Company Name", "company_name", F.col("symbol")
            ),
            "sector": sector,
            "industry": column_or_default("Industry", "industry", sector),
        }
    )
    return last_by_position(
        metadata, ["list_name", "symbol"], "company", "sector", "industry"
    )


def with_classification(
    df: DataFrame, members: DataFrame, *columns: str, default: str | None = None
) -> DataFrame:
    """Add ``columns`` from each symbol's last row in ``members``, filling unmatched or null values with ``default``."""
    joined = join_lookup(
        df, last_by_position(members, ["symbol"], *columns), ["symbol"], "left"
    )
    return joined if default is None else joined.fillna(default, list(columns))


def with_tile_sector(df: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``sector``, which groups symbols in a heatmap. Its value is the index list's *industry*."""
    return with_classification(
        df, members, "industry", default=UNCLASSIFIED
    ).withColumnRenamed("industry", "sector")


def parse_watchlist(symbols: SymbolInput, default_members: DataFrame) -> DataFrame:
    """Parse comma-separated symbols. Blank input falls back to ``default_members``; a lone comma yields no symbols."""
    text = F.lit(symbols if isinstance(symbols, str) else ",".join(symbols or []))
    parsed = default_members.sparkSession.range(1, numPartitions=1).filter(
        ~is_blank(text)
    )
    parsed = parsed.select(F.explode(typed_symbols(text)).alias("symbol"))
    return parsed.unionByName(default_members.filter(is_blank(text)).select("symbol"))
