"""Load recorded broker responses into a bar table, tracking results per fetch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.jobs.reports import report_counts, report_findings
from barloom.operators import fetching
from barloom.operators.bars import with_date
from barloom.operators.candles import filter_accepted, validate_values, filter_rejected
from barloom.operators.joins import join_lookup
from barloom.operators.rows import (
    collect_distinct_dates,
    first_by_position,
    get_latest_rows,
)
from barloom.schemas import OHLCV_FIELDS, LONG, STRING, TIMESTAMP_NTZ, schema
from barloom.sources.folders import append_new, next_run_folder
from barloom.sources.keyed_table import KeyedTable, TableSpec
from barloom.workspace import materialize, run_concurrently

FETCHED_BARS_LAYOUT = TableSpec(
    schema(
        symbol=STRING,
        instrument_token=LONG,
        exchange=STRING,
        timestamp=TIMESTAMP_NTZ,
        **OHLCV_FIELDS,
        fetch_id=LONG,
        version=LONG,
    ),
    key=("symbol", "timestamp"),
    dated_by="timestamp",
)


def _get_fetches_to_retry(
    responses: DataFrame, malformed_fetches: DataFrame
) -> DataFrame:
    """Return the failed and malformed fetches with their request parameters and failure ``reason``."""
    request_params = responses.groupBy("fetch_id", "instrument_token").agg(
        F.min("from_date").alias("from_date"), F.max("to_date").alias("to_date")
    )
    succeeded = fetching.attempts_within_retry_limit(responses).filter(
        F.isnull("error_type")
    )
    failed = fetching.fetch_outcomes(responses).join(succeeded, "fetch_id", "left_anti")
    reasons = failed.select(
        "fetch_id", F.col("outcome").alias("reason"), "error_type"
    ).unionByName(
        malformed_fetches.withColumn("reason", F.lit("unreadable")),
        allowMissingColumns=True,
    )
    return request_params.join(reasons, "fetch_id")


def _validate_candles(parsed: DataFrame, instruments: DataFrame) -> DataFrame:
    listings = first_by_position(
        instruments, ["instrument_token"], "tradingsymbol", "exchange"
    ).dropna()
    enriched = join_lookup(
        parsed,
        listings.withColumnRenamed("tradingsymbol", "symbol"),
        ["instrument_token"],
        "left",
    )
    candles = fetching.explode_candles(
        enriched, "fetch_id", "reply_id", "instrument_token", "symbol", "exchange"
    )
    reason = F.when(F.isnull("symbol"), "no_instrument").otherwise(F.col("reason"))
    return validate_values(candles).withColumn("reason", reason)


def load_responses(
    responses: DataFrame, instruments: DataFrame, output_dir: str
) -> KeyedTable:
    """Upsert candles from successful, fully parsed fetches into ``output_dir/bars``, keeping the latest per key.

    Invalid candles and those with no matching instrument go to ``output_dir/quarantine``. Under ``output_dir/run-N``,
    ``repeat`` lists the fetches to retry and ``counts`` reconciles each fetch's distinct candles with its stored bars.
    Only changed rows are written, so the load is safe to rerun.
    """
    spark = responses.sparkSession
    table = KeyedTable(spark, f"{output_dir}/bars", FETCHED_BARS_LAYOUT)
    run_dir = next_run_folder(spark, output_dir)
    parsed = materialize(
        fetching.parse_candles_permissive(fetching.successful_replies(responses)).drop(
            "body"
        )
    )
    malformed_fetches = parsed.filter(F.isnull("candles")).select("fetch_id").distinct()
    validated = _validate_candles(
        join_lookup(parsed, malformed_fetches, ["fetch_id"], "left_anti"), instruments
    )
    first_arrival = F.min(F.struct("reply_id", "position")).alias("sent")
    candles = materialize(
        filter_accepted(validated).groupBy(table.layout.content).agg(first_arrival)
    )
    run_concurrently(
        spark,
        lambda: table.upsert(
            materialize(get_latest_rows(candles, table.layout.key, "sent"))
        ),
        lambda: append_new(
            filter_rejected(validated), f"{output_dir}/quarantine", arrival="reply_id"
        ),
        lambda: report_findings(
            _get_fetches_to_retry(responses, malformed_fetches),
            f"{run_dir}/repeat",
            "fetches must be repeated",
        ),
    )
    batch_counts = candles.groupBy("fetch_id").agg(F.count("*").alias("batch_count"))
    bars = table.layout.current(
        table.rows_beside(candles, collect_distinct_dates(with_date(candles)))
    )
    stored_counts = bars.groupBy("fetch_id").agg(F.count("*").alias("stored_count"))
    report_counts(
        batch_counts.join(stored_counts, "fetch_id", "left"),
        f"{run_dir}/counts",
        "fetches",
    )
    return table
