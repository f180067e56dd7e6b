"""Read WARC archives in parallel splits, without an index or relying on magic bytes alone.

A task that starts mid-file cannot identify record boundaries, because a payload may contain
anything, even a whole archive. Each split therefore first reports its candidate records, each with
the offset of its successor. The real records are those on the chain from offset 0, and pointer
jumping finds them in a logarithmic number of steps: in NumPy within a split, and with joins across
the splits of a file. Each split is then read from the offset at which the chain enters it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lapsewatch.llm import storage
from lapsewatch.llm.frames import settle, get_shuffle_partitions
from lapsewatch.llm.warc_records import ArchiveSplit

SPLIT_BYTES = 2**23

_SPLITS_PER_TASK = 32
_BYTES_PER_BATCH = 2**22
_RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``path`` and ``length`` of the files that match a glob pattern."""
    path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    return (
        spark.read.format("binaryFile")
        .load(pattern)
        .select(path.alias("path"), "length")
    )


def read_records(
    archives: DataFrame, split_bytes: int = SPLIT_BYTES, strict: bool = True
) -> DataFrame:
    """Read all records from ``archives`` (``path``, ``length``), plain or gzipped per record.

    Returns ``path``, ``offset``, the header ``fields`` keyed by lower-cased name, and ``payload``.
    Empty files and null paths are skipped, and duplicate files are read once. A broken record chain
    fails the job; with ``strict=False``, the rest of that file is skipped instead.
    """
    archives = (
        archives.select("path", "length")
        .where("path IS NOT NULL AND length > 0")
        .distinct()
    )
    split_indices = F.expr(f"sequence(0, (length - 1) div {split_bytes})")
    splits = archives.select("path", F.explode(split_indices).alias("split"))
    n_splits, max_split_index = splits.agg(F.count("*"), F.max("split")).first()
    n_tasks = max(
        min(n_splits, get_shuffle_partitions(splits)), n_splits // _SPLITS_PER_TASK, 1
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            stop = (row["offset"] // split_bytes + 1) * split_bytes
            yield from _read_chain(row["path"], row["offset"], stop, strict)

    candidates = settle(find_candidates(splits.repartition(n_tasks), split_bytes))
    entries = _find_chain_entry_offsets(archives, candidates, max_split_index or 0)
    return entries.repartition(n_tasks).mapInArrow(
        read_splits, from_arrow_schema(_RECORDS_SCHEMA)
    )


def find_candidates(splits: DataFrame, split_bytes: int) -> DataFrame:
    """Find each candidate's ``offset``, ``successor``, and its chain's ``exit`` from the split."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            start = row["split"] * split_bytes
            with storage.open_file(row["path"]) as file:
                candidates = ArchiveSplit(file, start, start + split_bytes).candidates()
            if candidates:
                offsets, successors = map(np.array, zip(*candidates))
                paths = [row["path"]] * len(candidates)
                columns = [
                    paths,
                    offsets,
                    successors,
                    _find_exit_offsets(offsets, successors),
                ]
                yield pa.record_batch(columns, ["path", "offset", "successor", "exit"])

    return splits.mapInArrow(
        scan, "path string, offset bigint, successor bigint, exit bigint"
    )


def _find_exit_offsets(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the first offset on each candidate's chain that is not a candidate in this split."""
    next_idx = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
    last_idx = np.where(
        offsets[next_idx] == successors, next_idx, np.arange(len(offsets))
    )
    while not np.array_equal(jumped_idx := last_idx[last_idx], last_idx):
        last_idx = jumped_idx
    return successors[last_idx]


def _find_chain_entry_offsets(
    archives: DataFrame, candidates: DataFrame, max_hops: int
) -> DataFrame:
    """Return each ``path`` and ``offset`` where a file's real record chain enters a split or ends.

    Only a file's start or a chain's exit can be such an offset. Each iteration doubles the distance
    the pointers jump, and with it the length of the chain known to be reachable.
    """
    join_keys = ["path", "offset"]
    starts = archives.select("path", F.lit(0).cast("bigint").alias("offset"))
    possible_entries = starts.union(candidates.select("path", "exit")).distinct()
    pointers = possible_entries.join(candidates, join_keys, "left").select(
        *join_keys, "exit", (F.col("offset") == 0).alias("reached")
    )
    for _ in range(max_hops.bit_length()):
        pointers = settle(pointers)
        reachable = pointers.where("reached").selectExpr(
            "path", "exit AS offset", "true AS marked"
        )
        next_hops = pointers.selectExpr("path", "offset AS exit", "exit AS further")
        pointers = (
            pointers.join(reachable, join_keys, "left")
            .join(next_hops, ["path", "exit"], "left")
            .selectExpr(
                *join_keys,
                "further AS exit",
                "reached OR marked IS NOT NULL AS reached",
            )
        )
    return pointers.where("reached").select(join_keys)


def _read_chain(
    path: str, offset: int, stop: int, strict: bool
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    with storage.open_file(path) as file:
        split = ArchiveSplit(file, offset, stop)
        while offset < min(stop, split.file_size):
            parsed = split.record_at(offset)
            if not parsed and strict:
                raise ValueError(f"{path} has no whole record at offset {offset}")
            if not parsed:
                break
            record, successor = parsed
            payload = record.payload
            rows.append(
                dict(path=path, offset=offset, fields=record.fields, payload=payload)
            )
            offset, batch_bytes = successor, batch_bytes + len(payload)
            if batch_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())
