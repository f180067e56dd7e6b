"""Call a slow external service once per row, under a cluster-wide concurrency limit."""

import logging
import math
import threading
import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapsewatch.services import Service, ServiceError
from lapsewatch.sources.scratch import stage

logger = logging.getLogger(__name__)

_RESPONSE_TYPE = pa.struct(
    {"accepted": pa.bool_(), "error": pa.string(), "fatal": pa.bool_()}
)


def call_service(
    requests: DataFrame,
    request_count: int,
    key_columns: Sequence[str],
    service: Service,
    build_argument: Callable[[dict], object],
    write_responses: Callable[[DataFrame], DataFrame],
) -> None:
    """Call ``service`` for ``request_count`` staged ``requests``, identified by ``key_columns``.

    ``build_argument`` converts a request to the service's input. ``write_responses`` receives the
    requests in batches, with ``accepted`` and ``error`` columns added. Every evaluation of a batch
    triggers its calls, so the callback must write it exactly once and return all rows stored so far.

    Calls are I/O-bound, so each task runs several concurrently; tasks times threads never exceeds
    the service's concurrency limit. A task stops taking rows after its deadline or an unexpected
    error. It still completes normally so that its responses are committed, and only then is the
    error raised on the driver as a :class:`ServiceError`.
    """
    sc = requests.sparkSession.sparkContext
    if sc.getConf().get("spark.speculation", "false").lower() == "true":
        logger.warning(
            "spark.speculation is on: duplicate tasks will repeat outside calls"
        )
    if not request_count:
        return
    task_count = min(service.concurrency, sc.defaultParallelism, request_count)
    schema = StructType(list(requests.schema))
    schema = (
        schema.add("accepted", "boolean").add("error", "string").add("fatal", "boolean")
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        caller = _ServiceCaller(
            service, build_argument, service.concurrency // task_count
        )
        return map(caller.answer_batch, batches)

    for batch in _split_into_batches(
        requests, key_columns, math.ceil(request_count / service.calls_per_commit)
    ):
        while True:
            metrics = Observation()
            responses = (
                batch.repartition(task_count, *key_columns)
                .mapInArrow(process_partition, schema)
                .observe(
                    metrics,
                    F.expr("count_if(fatal IS NULL) AS unasked"),
                    F.expr("count(error) AS unanswered"),
                    F.expr("max(IF(fatal, error, NULL)) AS failure"),
                )
            )
            stored = write_responses(
                responses.filter("fatal IS NOT NULL").drop("fatal")
            )
            pending_count, error_count, fatal_error = metrics.get.values()
            if fatal_error:
                raise ServiceError(
                    f"{fatal_error}; the answers received so far are stored"
                )
            if error_count:
                logger.warning(
                    "%d of %d outside calls got no answer", error_count, request_count
                )
            if not pending_count:
                break
            batch = stage(
                batch.join(stored, list(key_columns), "left_anti").select(
                    *requests.columns
                )
            )


def _split_into_batches(
    requests: DataFrame, key_columns: Sequence[str], batch_count: int
) -> Iterator[DataFrame]:
    if batch_count == 1:
        yield requests
        return
    bucketed = requests.withColumn(
        "wave", F.pmod(F.xxhash64(*key_columns), F.lit(batch_count))
    )
    clustered = stage(bucketed.orderBy("wave"))
    for batch_id in range(batch_count):
        yield clustered.filter(F.col("wave") == batch_id).drop("wave")


class _ServiceCaller:
    """Run the service calls of one Spark task. Unattempted rows get null response columns."""

    def __init__(
        self, service: Service, build_argument: Callable[[dict], object], threads: int
    ) -> None:
        self._call = service.call
        self._argument = build_argument
        self._threads = threads
        self._deadline = time.monotonic() + service.seconds_per_commit
        self._stop = threading.Event()

    def answer_batch(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        responses = [(None, None, None)] * len(batch)
        pending_rows = enumerate(batch.to_pylist())
        lock = threading.Lock()

        def run_worker(_: int) -> None:
            while not self._stop.is_set():
                with lock:
                    index, row = next(pending_rows, (None, None))
                if index is None:
                    return
                responses[index] = self._answer(row)
                if time.monotonic() >= self._deadline:
                    self._stop.set()

        with ThreadPoolExecutor(self._threads) as pool:
            list(pool.map(run_worker, range(self._threads)))
        columns = [*batch.columns, *pa.array(responses, _RESPONSE_TYPE).flatten()]
        return pa.record_batch(columns, [*batch.column_names, *_RESPONSE_TYPE.names])

    def _answer(self, row: dict) -> tuple[bool | None, str | None, bool]:
        try:
            accepted = self._call(self._argument(row))
            if accepted is None:
                raise TypeError(
                    "an outside service must return True or False, not None"
                )
            return bool(accepted), None, False
        except OSError as error:
            return None, repr(error), False
        except Exception as error:
            self._stop.set()
            return None, repr(error), True
