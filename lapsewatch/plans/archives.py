"""Archive raw feeds into compact tables for long-term retention."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.log_lines import run_day
from lapsewatch.operators.estimates import merge_sketches, reach_sketches
from lapsewatch.operators.worker_logs import parse_worker_logs
from lapsewatch.sources.stores import min_max_filter
from lapsewatch.sources.warehouse import Warehouse

_LINE_KEY = ["log_file", "line_no"]


def archive_worker_logs(logs: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append new log lines to the event table, partitioned by run day, and return that table.

    Lines that match no known format are also stored verbatim in ``warehouse.unrecognised_lines``.
    """
    # An empty partition value is read back as null.
    partition_filter = min_max_filter(
        logs.select(run_day()).distinct(), "run_day"
    ) | F.isnull("run_day")
    warehouse.log_events.append_missing(
        parse_worker_logs(logs).select("*", run_day()), _LINE_KEY, partition_filter
    )
    events = warehouse.log_events.read()
    unrecognised = events.filter(partition_filter).filter("event = 'other'")
    unrecognised = unrecognised.select(
        *_LINE_KEY, F.col("raw_line").alias("log_line"), run_day()
    )
    warehouse.unrecognised_lines.append_missing(
        unrecognised, _LINE_KEY, partition_filter
    )
    return events


def archive_reach(receipts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge the receipts into the stored sketch of each run, and return all sketches."""
    sketch_table = warehouse.reach_sketches
    return sketch_table.write(
        merge_sketches(sketch_table.read().unionByName(reach_sketches(receipts)))
    )
