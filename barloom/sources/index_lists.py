"""Read and write index constituent lists in their published CSV format."""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.schemas import CONSTITUENTS_SCHEMA, LONG, STRING, schema
from barloom.sources.folders import create_empty_df
from barloom.sources.text_files import read_csv, with_file_order, write_csv
from barloom.workspace import run_concurrently

# Maps each supported CSV header to its output column.
HEADER_TO_COLUMN = {
    "Symbol": "symbol",
    "Company Name": "company_name",
    "Industry": "industry",
    "Sector": "sector",
}

# Optional column that preserves row order when a list spans files with different headers.
POSITION_COLUMN = "Position"

_FILE_SCHEMA = schema(
    **dict.fromkeys(HEADER_TO_COLUMN, STRING), **{POSITION_COLUMN: LONG}
)


def read_index_list(spark: SparkSession, path: str, list_name: str) -> DataFrame:
    """Read an index list from a CSV file or directory as ``constituents`` rows. Missing columns are null."""
    raw_df = read_csv(spark, path, _FILE_SCHEMA)
    file_columns = [header for header in raw_df.columns if header in HEADER_TO_COLUMN]
    return with_file_order(raw_df).select(
        F.col(POSITION_COLUMN if POSITION_COLUMN in raw_df.columns else "pos").alias(
            "pos"
        ),
        F.lit(list_name).alias("list_name"),
        F.lit(file_columns).cast("array<string>").alias("file_columns"),
        *[
            (
                F.col(header) if header in file_columns else F.lit(None).cast(STRING)
            ).alias(column)
            for header, column in HEADER_TO_COLUMN.items()
        ],
    )


def read_index_lists(
    spark: SparkSession, paths_by_list: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Read the CSV files of several index lists and union them into one ``constituents`` DataFrame."""
    read_tasks = [
        partial(read_index_list, spark, path, name)
        for name, paths in paths_by_list.items()
        for path in paths
    ]
    if not read_tasks:
        return create_empty_df(spark, CONSTITUENTS_SCHEMA)
    return reduce(DataFrame.unionByName, run_concurrently(spark, *read_tasks))


def export_index_lists(
    constituents_df: DataFrame, output_dir: str
) -> dict[str, list[str]]:
    """Write each index list as CSV, preserving its header and row order. Return the paths by list name."""
    file_specs = sorted(
        constituents_df.select("list_name", "file_columns").distinct().collect()
    )
    files_per_list = Counter(name for name, _ in file_specs)
    paths_by_list = {name: [] for name in files_per_list}
    write_tasks = []
    for file_index, (name, file_columns) in enumerate(file_specs):
        headers = [
            header
            for header in dict.fromkeys([*file_columns, "Symbol"])
            if header in HEADER_TO_COLUMN
        ]
        output_cols = [
            F.col(HEADER_TO_COLUMN[header]).alias(header) for header in headers
        ]
        if files_per_list[name] > 1:
            output_cols.append(F.col("pos").alias(POSITION_COLUMN))
        in_file = (F.col("list_name") == name) & (
            F.col("file_columns") == F.lit(file_columns).cast("array<string>")
        )
        paths_by_list[name].append(f"{output_dir}/list-{file_index}.csv")
        write_tasks.append(
            partial(
                write_csv,
                constituents_df.filter(in_file).orderBy("pos").select(output_cols),
                paths_by_list[name][-1],
            )
        )
    run_concurrently(constituents_df.sparkSession, *write_tasks)
    return paths_by_list
