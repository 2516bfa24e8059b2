"""Process historical data requests and parse the broker's responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.jobs.reports import report_findings, report_unresolved
from barloom.operators import fetching
from barloom.operators.instruments import resolve_tokens
from barloom.operators.joins import join_lookup
from barloom.schemas import CANDLE_FIELDS
from barloom.sources.broker import LiveBroker
from barloom.sources.folders import append_new, next_run_folder, write_folder
from barloom.workspace import materialize


def validate_requests(requests: DataFrame, rejected_path: str) -> DataFrame:
    """Validate and return all requests. Rejected requests are reported with their ``refusal`` reason."""
    validated = fetching.checked_requests(requests)
    report_findings(
        validated.filter(F.col("refusal").isNotNull()),
        rejected_path,
        "requests are refused",
    )
    return validated


def plan_windows(requests: DataFrame, rejected_path: str) -> DataFrame:
    """Split the requests that pass :func:`validate_requests` into request windows."""
    return fetching.split_request_windows(validate_requests(requests, rejected_path))


def parse_responses(responses: DataFrame, quarantine_path: str) -> DataFrame:
    """Return the distinct candles of every successful fetch. Malformed responses are quarantined in full."""
    is_malformed = F.col("candles").isNull()
    parsed = fetching.parse_candles(fetching.successful_replies(responses))
    parsed = materialize(parsed.withColumn("body", F.when(is_malformed, F.col("body"))))
    append_new(
        parsed.filter(is_malformed).drop("candles"), quarantine_path, arrival="reply_id"
    )
    return fetching.deduplicate_fetched_candles(parsed)


def fetch_requested(
    requests: DataFrame, instruments: DataFrame, broker: LiveBroker, output_dir: str
) -> DataFrame:
    """Fetch each distinct request window once and return its outcome.

    Raw responses are saved in ``output_dir/replies``, so a rerun fetches only the outstanding windows. Each run writes
    the ``refused`` requests, ``unresolved`` symbols and distinct ``candles`` to ``output_dir/run-N``. A failed window
    has a null ``candle_count`` and doesn't block the others.
    """
    run_dir = next_run_folder(requests.sparkSession, output_dir)
    tokens = materialize(resolve_tokens(requests, instruments))
    report_unresolved(tokens, f"{run_dir}/unresolved")

    window_cols = ["bar_interval", "window_start", "window_end"]
    requested_windows = (
        plan_windows(requests, f"{run_dir}/refused")
        .select("symbol", "exchange", *window_cols)
        .distinct()
    )
    windows = (
        join_lookup(requested_windows, tokens, ["symbol", "exchange"])
        .select("instrument_token", *window_cols)
        .dropna()
        .distinct()
    )
    responses = broker.replies(windows, f"{output_dir}/replies")

    series_cols = ["instrument_token", "bar_interval"]
    parsed = materialize(fetching.parse_candles(responses).drop("body"))
    candles = fetching.explode_candles(parsed, *series_cols).select(
        *series_cols, *CANDLE_FIELDS
    )
    write_folder(candles.distinct(), f"{run_dir}/candles")
    candle_counts = parsed.groupBy(
        "fetch_id", *series_cols, "from_date", "to_date"
    ).agg(F.max(F.array_size("candles")).alias("candle_count"))
    return candle_counts.join(fetching.fetch_outcomes(responses), "fetch_id").drop(
        "fetch_id"
    )
