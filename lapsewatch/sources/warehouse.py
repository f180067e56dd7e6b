"""The warehouse directory layout and the output tables that jobs write to it."""

from pyspark.sql import SparkSession

from lapsewatch.sources.scratch import new_scratch_path
from lapsewatch.sources.stores import AppendOnlyTable, VersionedTable
from lapsewatch.sources.tables import (
    ACCOUNTS,
    DELIVERY_RECEIPTS,
    JOB_QUEUE,
    WORKER_LOGS,
    Table,
)

MESSAGE_SCHEMA = "as_of bigint, id bigint, sender string, recipient string, body string"
AUDIT_EVENT_SCHEMA = "as_of bigint, id bigint, seq int, event string, logged_at string"
RUN_SUMMARY_SCHEMA = "as_of bigint, handled bigint, sent bigint, spent bigint"
VERDICT_SCHEMA = "email string, verdict boolean, error string, answered_at timestamp, purchase_id string"
RECEIPT_SCHEMA = (
    f"{DELIVERY_RECEIPTS.schema}, delivery_id string, retry_no int, error string"
)
DEAD_LETTER_SCHEMA = f"{MESSAGE_SCHEMA}, attempts int"
SUPERSEDED_MESSAGE_SCHEMA = f"{MESSAGE_SCHEMA}, job_no bigint"
JOB_EVENT_SCHEMA = (
    "job_no bigint, as_of bigint, id bigint, seq int, event string, logged_at timestamp, "
    "message_digest bigint"
)
QUEUED_JOB_SCHEMA = f"{JOB_QUEUE.schema}, id bigint"
RUN_PROGRESS_SCHEMA = (
    "as_of bigint, jobs bigint, handled bigint, percent int, finished boolean"
)
REACH_SKETCH_SCHEMA = "as_of bigint, sketch binary"
UNRECOGNISED_LINE_SCHEMA = f"{WORKER_LOGS.schema}, run_day string"
LOG_EVENT_SCHEMA = (
    "log_file string, line_no bigint, event string, logged_at bigint, id bigint, email string, "
    "raw_line string, run_day string"
)


class Warehouse:
    """The output tables under ``root``.

    Jobs that share a root can use each other's output and resume interrupted work. If no root is
    given, a new, empty one under the shared checkpoint directory is used.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root = str(root or new_scratch_path(spark, "warehouse")).rstrip("/")

        self.outbox = VersionedTable(spark, f"{root}/outbox", MESSAGE_SCHEMA, ["as_of"])
        self.audit_log = VersionedTable(
            spark, f"{root}/audit_log", AUDIT_EVENT_SCHEMA, ["run_day", "as_of"]
        )
        self.run_summaries = VersionedTable(
            spark, f"{root}/run_summaries", RUN_SUMMARY_SCHEMA, ["as_of"]
        )
        self.dead_letters = VersionedTable(
            spark, f"{root}/dead_letters", DEAD_LETTER_SCHEMA
        )
        self.reach_sketches = VersionedTable(
            spark, f"{root}/reach_sketches", REACH_SKETCH_SCHEMA
        )
        self.queue_progress = VersionedTable(
            spark, f"{root}/queue_progress", RUN_PROGRESS_SCHEMA
        )
        self.reliable_lists = VersionedTable(
            spark, f"{root}/reliable_lists", ACCOUNTS.schema, ["load_id", "moment"]
        )

        self.verdicts = AppendOnlyTable(
            spark, f"{root}/verdicts", VERDICT_SCHEMA, bucket_by="email"
        )
        self.receipts = AppendOnlyTable(spark, f"{root}/receipts", RECEIPT_SCHEMA)
        self.queue = AppendOnlyTable(
            spark, f"{root}/{JOB_QUEUE.name}.parquet", QUEUED_JOB_SCHEMA
        )
        self.retry_queue = AppendOnlyTable(
            spark, f"{root}/retry_queue", QUEUED_JOB_SCHEMA
        )
        self.job_trail = AppendOnlyTable(
            spark, f"{root}/job_trail", JOB_EVENT_SCHEMA, ["as_of"], "job_no"
        )
        self.worker_outbox = AppendOnlyTable(
            spark, f"{root}/worker_outbox", MESSAGE_SCHEMA, ["as_of"], "id"
        )
        self.superseded_messages = AppendOnlyTable(
            spark, f"{root}/superseded_messages", SUPERSEDED_MESSAGE_SCHEMA
        )
        self.log_events = AppendOnlyTable(
            spark, f"{root}/log_events", LOG_EVENT_SCHEMA, ["run_day"]
        )
        self.unrecognised_lines = AppendOnlyTable(
            spark, f"{root}/unrecognised_lines", UNRECOGNISED_LINE_SCHEMA
        )

    def table(self, table: Table) -> VersionedTable:
        """Return the versioned store for an operational table."""
        return VersionedTable(self.spark, f"{self.root}/{table.name}", table.schema)

    def quarantine(self, feed: Table) -> VersionedTable:
        """Return the quarantine table for an import feed, partitioned by load.

        It holds the raw values of each rejected row and the rejection reason.
        """
        path = f"{self.root}/quarantine/{feed.name}"
        schema = f"{feed.schema}, reason string, load_id string"
        return VersionedTable(self.spark, path, schema, ["load_id"])

    def stream_folder(self, name: str) -> str:
        """Return the directory for a stream's checkpoint and output, which must stay in sync."""
        return f"{self.root}/streams/{name}"

    def model_folder(self, name: str) -> str:
        """Return the directory that stores the versions of a trained model."""
        return f"{self.root}/models/{name}"
