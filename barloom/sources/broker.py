"""Candle sources for the loaders: the live broker API or previously landed candles."""

import datetime as dt
import json
import math
import numbers
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.functions.times import date_of, parse_wall_clock
from barloom.market import (
    INITIAL_BACKOFF_SECONDS,
    MAX_ATTEMPTS,
    THROTTLE_ERROR_TYPE,
    THROTTLE_MESSAGE,
)
from barloom.operators.fetching import fetch_outcomes, explode_candles, parse_candles
from barloom.operators.joins import broadcast_if_small
from barloom.operators.rows import null_safe_anti_join
from barloom.schemas import CANDLE_FIELDS, INT, LONG, STRING, schema
from barloom.sources.folders import get_append_writer, read_folder, write_folder
from barloom.workspace import materialize, new_scratch_path

# A single broker API call: takes (instrument token, start date, end date, interval) and returns raw candles.
HistoryFetcher = Callable[[int, dt.date, dt.date, str], Iterable[Mapping]]

_WINDOW_KEY = ["instrument_token", "bar_interval", "from_date", "to_date"]
_REPLY_SCHEMA = schema(
    fetch_id=LONG,
    reply_id=LONG,
    attempt=INT,
    error_type=STRING,
    error_message=STRING,
    body=STRING,
)

# Upper bound on candles per response. Using it as the sequence stride between windows preserves a symbol's candle order.
_MAX_CANDLES_PER_WINDOW = 1 << 31

# A task flushes its buffered responses to Spark once their count or total body length reaches these limits.
_MAX_BATCH_REPLIES = 1000
_MAX_BATCH_CHARS = 1 << 20

# Each commit is sized from the previous commit's throughput, and grows by at most this factor.
_COMMIT_GROWTH_FACTOR = 8


class FetchError(RuntimeError):
    """Raised when some windows could not be fetched. ``delivered`` holds the candles from the successful ones."""

    def __init__(self, message: str, delivered: DataFrame):
        super().__init__(message)
        self.delivered = delivered


class CandleSource(Protocol):
    """Interface for fetching the candles in a set of request windows."""

    def fetch(self, windows: DataFrame, folder: str) -> DataFrame:
        """Return each window's candles with ``symbol``, ``instrument_token`` and the sequence number ``candle_seq``.

        A source may checkpoint its progress in ``folder``. A restarted load passes the same folder.
        """


@dataclass(frozen=True)
class LandedCandleSource:
    """Candle source backed by a table of previously fetched candles."""

    candles: DataFrame

    def fetch(self, windows: DataFrame, folder: str) -> DataFrame:
        """Join on token and day. Candles without a parseable date go to the first window, to be quarantined later."""
        days = F.sequence("window_start", "window_end")
        days = F.when(
            F.col("window_no") == 0, F.array_append(days, F.lit(None).cast("date"))
        ).otherwise(days)
        requested_days = windows.select(
            "symbol",
            F.col("instrument_token").alias("token"),
            F.explode(days).alias("asked_day"),
        )
        dated_candles = self.candles.withColumn(
            "day", date_of(parse_wall_clock("date"))
        )
        join_condition = (F.col("instrument_token") == F.col("token")) & F.col(
            "day"
        ).eqNullSafe(F.col("asked_day"))
        matched_candles = dated_candles.join(
            broadcast_if_small(requested_days), join_condition
        )
        return matched_candles.select(
            "symbol", "instrument_token", "candle_seq", *CANDLE_FIELDS
        )


@dataclass(frozen=True)
class RateLimit:
    """Rate limit shared by ``lanes`` parallel tasks without coordination.

    Time is divided into slots of one call each, assigned to tasks round-robin. This requires synchronized clocks and
    ``spark.speculation`` disabled, since a speculative task would use the same slots as the original.
    """

    calls_per_second: float = 3
    lanes: int = 3
    clock: Callable[[], float] = time.time
    sleep: Callable[[float], None] = time.sleep

    def turns(self, task_index: int) -> Iterator[None]:
        """Yield one permit per iteration, blocking until the task's next unused time slot."""
        slot = -1
        while True:
            now = self.clock()
            earliest_slot = max(math.ceil(now * self.calls_per_second), slot + 1)
            slot = earliest_slot + (task_index - earliest_slot) % self.lanes
            self.sleep(max(0.0, slot / self.calls_per_second - now))
            yield


def _plain(value: object) -> int | float | str | None:
    """Make a client value JSON-serializable. NaN and infinity become null, affecting one candle, not the whole response."""
    if isinstance(value, numbers.Integral):
        return int(value)
    if isinstance(value, numbers.Number):
        return float(value) if math.isfinite(value) else None
    return None if value is None else str(value)


def _serialize_candles(candles: list[dict]) -> str:
    try:
        return json.dumps(candles, default=_plain, allow_nan=False)
    except ValueError:
        return json.dumps(
            [
                {name: _plain(value) for name, value in candle.items()}
                for candle in candles
            ]
        )


def _fetch_with_retries(
    fetch_history: HistoryFetcher,
    request: dict,
    permits: Iterator[None],
    sleep: Callable[[float], None],
) -> Iterator[dict]:
    """Fetch one window, retrying with exponential backoff when throttled. Yield one response per attempt."""
    request_args = [
        request[name]
        for name in ("instrument_token", "from_date", "to_date", "bar_interval")
    ]
    for retries in range(MAX_ATTEMPTS):
        response = {
            **request,
            "reply_id": request["fetch_id"] * MAX_ATTEMPTS + retries,
            "attempt": retries + 1,
        }
        next(permits)
        try:
            candles = [dict(candle) for candle in fetch_history(*request_args)]
        except Exception as error:
            error_types, message = [cls.__name__ for cls in type(error).__mro__], str(
                error
            )
            is_throttled = (
                THROTTLE_ERROR_TYPE in error_types and THROTTLE_MESSAGE in message
            )
            yield {
                **response,
                "error_type": THROTTLE_ERROR_TYPE if is_throttled else error_types[0],
                "error_message": message,
            }
            if not is_throttled:
                return
            sleep(INITIAL_BACKOFF_SECONDS * 2**retries)
        else:
            yield {**response, "body": _serialize_candles(candles)}
            return


def _windows_to_requests(windows: DataFrame) -> DataFrame:
    return windows.withColumnsRenamed(
        {"window_start": "from_date", "window_end": "to_date"}
    )


@dataclass(frozen=True)
class LiveBroker:
    """Candle source that calls the broker API from executors, using ``limit.lanes`` parallel tasks.

    ``connect`` runs once per task and returns the :data:`HistoryFetcher` of an authenticated client. Responses are
    committed about every ``windows_per_commit`` windows, or every ``seconds_per_commit`` at the last measured
    throughput, whichever covers more windows. An interruption or task failure loses at most one commit's work.
    """

    connect: Callable[[], HistoryFetcher]
    limit: RateLimit = RateLimit()
    windows_per_commit: int = 2000
    seconds_per_commit: float = 30

    def _call(
        self, requests: DataFrame, response_schema: StructType, keep_going: bool
    ) -> DataFrame:
        arrow_schema = to_arrow_schema(response_schema)
        connect = self.connect
        rate_limit = self.limit
        max_error_budget = self.windows_per_commit

        def fetch_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            fetch_history = connect()
            permits = rate_limit.turns(TaskContext.get().partitionId())
            error_budget = 0
            for batch in batches:
                for request in batch.to_pylist():
                    responses = list(
                        _fetch_with_retries(
                            fetch_history, request, permits, rate_limit.sleep
                        )
                    )
                    yield from responses
                    error_budget = min(
                        error_budget + (-1 if "error_type" in responses[-1] else 1),
                        max_error_budget,
                    )
                    if error_budget < 0 and not keep_going:
                        return

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer, buffered_chars = [], 0
            for response in fetch_responses(batches):
                buffer.append(response)
                buffered_chars += len(response.get("body", ""))
                if (
                    len(buffer) >= _MAX_BATCH_REPLIES
                    or buffered_chars >= _MAX_BATCH_CHARS
                ):
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffered_chars = [], 0
            if buffer:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

        partitioned_requests = requests.repartition(
            rate_limit.lanes, *_WINDOW_KEY
        ).sortWithinPartitions("tries", *_WINDOW_KEY)
        return partitioned_requests.mapInArrow(process_partition, response_schema)

    def _commits(self, pending: DataFrame) -> Iterator[DataFrame]:
        """Yield one batch of requests per commit, sized by how long the caller took to process the previous batch.

        Requests are stored in sorted buckets of about ``windows_per_commit``, so a commit reads only its own buckets.
        """
        num_buckets = math.ceil(pending.count() / self.windows_per_commit)
        bucket = F.when(
            F.isnull("tries"), F.pmod(F.xxhash64(*_WINDOW_KEY), F.lit(num_buckets))
        ).otherwise(num_buckets - 1)
        queue = pending.withColumn("turn", bucket)
        if num_buckets > 1:
            queue = write_folder(
                queue.orderBy("turn"), new_scratch_path(pending.sparkSession, "pending")
            )
        next_bucket, buckets_per_commit = 0, 1
        while next_bucket < num_buckets:
            start_time = time.perf_counter()
            yield queue.where(
                F.col("turn").between(next_bucket, next_bucket + buckets_per_commit - 1)
            ).drop("turn")
            next_bucket += buckets_per_commit
            buckets_per_commit = max(
                1,
                int(
                    buckets_per_commit
                    * min(
                        _COMMIT_GROWTH_FACTOR,
                        self.seconds_per_commit / (time.perf_counter() - start_time),
                    )
                ),
            )

    def replies(
        self, windows: DataFrame, path: str, keep_going: bool = True
    ) -> DataFrame:
        """Fetch the windows that have no parseable response at ``path`` yet, appending one row per API call.

        Returns each window's latest fetch, with ``bar_interval`` and the columns of ``broker_replies``. Each window is
        fetched separately, so a retry repeats only one call. Errors are recorded, not raised, and previously failed
        windows are fetched last. If ``keep_going`` is false, fetching stops once most of a task's windows fail.
        """
        spark = windows.sparkSession
        requests = materialize(
            _windows_to_requests(windows).select(_WINDOW_KEY).distinct()
        )
        response_schema = StructType([*requests.schema, *_REPLY_SCHEMA])
        previous_responses = read_folder(spark, path, response_schema)
        (next_fetch_id,) = previous_responses.agg(
            F.zeroifnull(F.max("fetch_id") + 1)
        ).first()
        completed = (
            parse_candles(previous_responses)
            .where(F.col("candles").isNotNull())
            .select(_WINDOW_KEY)
        )
        fetch_counts = previous_responses.groupBy(_WINDOW_KEY).agg(
            F.count_distinct("fetch_id").alias("tries")
        )
        pending = null_safe_anti_join(requests, completed).join(
            fetch_counts, _WINDOW_KEY, "left"
        )
        pending = materialize(
            pending.withColumn(
                "fetch_id", next_fetch_id + F.monotonically_increasing_id()
            )
        )

        for batch in self._commits(pending):
            responses = self._call(batch, response_schema, keep_going)
            observation = Observation()
            get_append_writer(
                responses.observe(
                    observation, F.count_if(F.col("attempt") == 1).alias("fetches")
                )
            ).parquet(path)
            if not keep_going and observation.get["fetches"] < batch.count():
                break
        all_responses = read_folder(spark, path, response_schema)
        latest_fetches = (
            all_responses.join(requests, _WINDOW_KEY, "left_semi")
            .groupBy(_WINDOW_KEY)
            .agg(F.max("fetch_id").alias("fetch_id"))
        )
        return all_responses.join(latest_fetches, "fetch_id", "left_semi")

    def fetch(self, windows: DataFrame, folder: str) -> DataFrame:
        """Fetch every window. Raise :class:`FetchError` if any failed, exhausted its retries or could not be parsed."""
        responses = self.replies(windows, f"{folder}/replies", keep_going=False)
        failure_counts = (
            fetch_outcomes(responses)
            .where(F.col("outcome") != "ok")
            .groupBy("outcome", "error_type")
            .count()
        )
        errors = [
            f"{count} {outcome} with {error_type}"
            for outcome, error_type, count in failure_counts.collect()
        ]
        parsed = materialize(
            parse_candles(responses.where(F.col("error_type").isNull())).drop("body")
        )
        if malformed_count := parsed.where(F.col("candles").isNull()).count():
            errors.append(f"{malformed_count} unreadable")
        window_responses = parsed.join(_windows_to_requests(windows), _WINDOW_KEY)
        candles = explode_candles(
            window_responses, "symbol", "instrument_token", "window_no"
        )
        candle_seq = F.col("window_no").cast("long") * _MAX_CANDLES_PER_WINDOW + F.col(
            "position"
        )
        fetched_candles = candles.select(
            "symbol", "instrument_token", candle_seq.alias("candle_seq"), *CANDLE_FIELDS
        )
        if errors:
            raise FetchError(
                f"windows not delivered: {', '.join(sorted(errors))}", fetched_candles
            )
        return fetched_candles
