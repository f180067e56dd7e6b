"""Queue worker that streams JSON jobs into outcomes, messages, an audit trail and live totals."""

import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.audience import count_valid_due_subscribers
from lapsewatch.operators.jobs import decode_jobs, job_events
from lapsewatch.operators.outcomes import apply_send_rules, message_digest, run_totals
from lapsewatch.operators.skew import salted_join
from lapsewatch.plans.campaign import Campaign
from lapsewatch.plans.validation import get_or_fetch_verdicts
from lapsewatch.session import run_concurrently
from lapsewatch.sources import files
from lapsewatch.sources.buckets import (
    collect_buckets,
    covering_range_filter,
    in_buckets,
)
from lapsewatch.sources.readers import stream_files
from lapsewatch.sources.scratch import (
    materialize_with_metrics,
    stage,
    stage_with_metrics,
)
from lapsewatch.sources.stores import AppendOnlyTable, UpsertTable
from lapsewatch.sources.tables import JOB_QUEUE
from lapsewatch.sources.warehouse import Warehouse
from lapsewatch.streaming.runner import process_available_batches

_COUNTERS = ("handled", "sent", "spent", "corrupt")
_TOTALS_SCHEMA = "as_of bigint, " + ", ".join(f"{name} bigint" for name in _COUNTERS)
_OUTCOME_SCHEMA = (
    "job_no bigint, as_of bigint, id bigint, email string, "
    "charged boolean, sendable boolean, corrupt boolean, batch bigint"
)
_JOB_KEY = ["as_of", "job_no"]


class QueueWorker:
    """Consumes one queue folder, using a dedicated checkpoint and set of tables.

    * ``outcomes`` has one row per decided job and is used to deduplicate redelivered jobs.
    * ``waiting`` is the retry queue for jobs whose email got no validator response. The worker
      streams it alongside the main queue, so they are retried at every start until decided.
    * ``quarantine`` stores corrupt jobs with their payloads.
    * ``totals`` counts the decided jobs of each run. ``spent`` includes one validation per
      unchecked job, even though jobs with the same email share one validator call.

    Messages are deduplicated and written to ``warehouse.worker_outbox``, and job events go to
    ``warehouse.job_trail``. A micro-batch reads only the affected runs and buckets of these tables.
    """

    def __init__(self, queue: str, campaign: Campaign, warehouse: Warehouse) -> None:
        spark = warehouse.spark
        self.queue = files.qualify_path(spark, queue)
        self.campaign = campaign
        self.warehouse = warehouse
        stream_name = f"worker_{zlib.crc32(self.queue.encode()):08x}"
        self._folder = folder = warehouse.stream_folder(stream_name)
        self.outcomes = AppendOnlyTable(
            spark, f"{folder}/outcomes", _OUTCOME_SCHEMA, ["as_of"], "job_no"
        )
        self.waiting = AppendOnlyTable(spark, f"{folder}/waiting", JOB_QUEUE.schema)
        self.quarantine = AppendOnlyTable(
            spark, f"{folder}/quarantine", JOB_QUEUE.schema, [], "job_no"
        )
        self.totals = UpsertTable(spark, f"{folder}/totals", _TOTALS_SCHEMA, ["as_of"])

    def work_off(self, files_per_batch: int | None = None) -> None:
        """Process all available undecided jobs, then stop."""
        spark = self.warehouse.spark
        files.make_folder(spark, self.waiting.path)
        queue_stream = stream_files(spark, self.queue, JOB_QUEUE, files_per_batch)
        retry_stream = stream_files(spark, self.waiting.path, JOB_QUEUE)
        process_available_batches(
            queue_stream.union(retry_stream),
            self._folder,
            self._handle,
            output_mode="append",
        )

    def grand_totals(self) -> DataFrame:
        """Return one row with the counters summed over all runs."""
        return self.totals.read().selectExpr(
            *(f"coalesce(sum({c}), 0) AS {c}" for c in _COUNTERS)
        )

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.warehouse.spark
        outbox = self.warehouse.worker_outbox
        pruning_metrics = (
            F.collect_set("as_of"),
            collect_buckets("job_no"),
            collect_buckets("id"),
        )
        jobs, (run_timestamps, job_buckets, id_buckets) = stage_with_metrics(
            decode_jobs(batch_df.distinct()), *pruning_metrics, spark=spark
        )
        if not run_timestamps:
            return
        run_filter = covering_range_filter("as_of", run_timestamps)
        job_filter = run_filter & in_buckets(job_buckets)
        subscriber_filter = run_filter & in_buckets(id_buckets)
        # Materializing preserves the partitioning. Reading back from Parquet would pack far more
        # of these narrow rows into each downstream sort task.
        outcomes, (undecided_count, corrupt_count) = materialize_with_metrics(
            self._settle(jobs), F.count_if(~F.col("decided")), F.count_if("corrupt")
        )

        decided_jobs = outcomes.filter("decided").withColumn("batch", F.lit(batch_id))
        messages = self.campaign.messages(decided_jobs).distinct()
        writes = [
            lambda: self.outcomes.append_missing(decided_jobs, _JOB_KEY, job_filter),
            lambda: outbox.append_missing(
                messages, messages.columns, subscriber_filter
            ),
        ]
        if undecided_count:
            writes.append(lambda: self._keep_waiting(jobs, outcomes))
        if corrupt_count:
            corrupt_jobs = jobs.filter("corrupt")
            writes.append(
                lambda: self.quarantine.append_missing(
                    corrupt_jobs, _JOB_KEY, job_filter
                )
            )
        run_concurrently(spark, *writes)

        # Mark jobs as done and count them only after their messages are persisted.
        run_concurrently(
            spark,
            lambda: self._extend_trail(outcomes, job_filter),
            lambda: self._count(batch_id, run_filter, job_filter),
        )

    def _settle(self, jobs: DataFrame) -> DataFrame:
        verdicts = get_or_fetch_verdicts(
            count_valid_due_subscribers(jobs), self.campaign.validator, self.warehouse
        )
        # Drop the payloads before the join, since only retried and corrupt jobs need them again.
        job_fields = jobs.select(
            *_JOB_KEY, "id", "username", "email", "checked", "valid", "corrupt"
        )
        outcomes = apply_send_rules(
            salted_join(job_fields, verdicts, "email", "left", spread_by="job_no")
        )
        return outcomes.withColumn("decided", F.expr("corrupt OR checked OR charged"))

    def _keep_waiting(self, jobs: DataFrame, outcomes: DataFrame) -> None:
        # Staging gives the join an accurate size for this list, which is small except in an outage.
        pending_emails = stage(
            outcomes.filter("NOT decided").select("email").distinct()
        )
        unchecked_jobs = jobs.filter("NOT checked")
        retry_jobs = salted_join(
            unchecked_jobs, pending_emails, "email", "left_semi", spread_by="job_no"
        )
        self.waiting.append(retry_jobs)

    def _extend_trail(self, outcomes: DataFrame, job_filter: Column) -> None:
        digest = message_digest(*self.campaign.message_columns())
        events = job_events(outcomes).withColumns(
            {
                "logged_at": F.current_timestamp(),
                "message_digest": F.when(F.col("event") == "sent", digest),
            }
        )
        self.warehouse.job_trail.append_missing(events, [*_JOB_KEY, "seq"], job_filter)

    def _count(self, batch_id: int, run_filter: Column, job_filter: Column) -> None:
        # Select the jobs first decided by this batch. This also holds when the batch is replayed.
        outcomes = self.outcomes.read(job_filter).filter(F.col("batch") == batch_id)
        corrupt_count = F.count_if("corrupt").alias("corrupt")
        batch_totals = outcomes.groupBy("as_of").agg(
            *run_totals(self.campaign.unit_cost), corrupt_count
        )
        combined_totals = self.totals.read(run_filter, before=batch_id).unionByName(
            batch_totals
        )
        sum_exprs = (F.sum(name).alias(name) for name in _COUNTERS)
        self.totals.upsert(combined_totals.groupBy("as_of").agg(*sum_exprs), batch_id)
