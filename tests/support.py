"""Test helpers for building small tables, comparing results and recording service calls."""

import json
import time
from collections import Counter
from collections.abc import Callable, Iterable
from contextlib import contextmanager
from itertools import accumulate
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lapsewatch.services import Service
from lapsewatch.sources.tables import MONEY, Table

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    MONEY: pa.decimal128(10, 2),
}


class SimulatedCrash(Exception):
    """Raised by a test to abort a job mid-run."""


def make_arrow_table(table: Table, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in table.fields]
    )
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, table: Table, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_tables(data_dir: Path, tables: dict[Table, list[tuple]]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(
            make_arrow_table(table, rows), data_dir / f"{table.name}.parquet"
        )
    return str(data_dir)


def add_file(data_dir: Path, table: Table, rows: list[tuple]) -> str:
    """Add a Parquet file to the source directory of ``table`` and return the directory path."""
    source_dir = data_dir / f"{table.name}.parquet"
    source_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
    )
    return str(source_dir)


@contextmanager
def _connect_duckdb(data_dir: str):
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{pattern}'")
        yield connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    with _connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return a multiset of rows for unordered comparison, rounding floats to nine decimals."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(f"{v:.9f}" if isinstance(v, float) else v for v in row) for row in rows
    )


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    with _connect_duckdb(data_dir) as connection:
        expected = connection.execute(sql).fetchall()
        assert result.columns == [column[0] for column in connection.description]
    assert to_multiset(result) == to_multiset(expected)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


class CallRecorder:
    """Wraps a service and logs calls from all tasks to a shared file, one line per call."""

    def __init__(self, path: Path) -> None:
        self._path = path
        path.touch()

    def service(self, handler: Callable, delay: float = 0.0, **limits: int) -> Service:
        path = str(self._path)

        def record_call(argument):
            start_time = time.time()
            time.sleep(delay)
            with open(path, "a") as log:
                log.write(json.dumps([argument, start_time, time.time()]) + "\n")
            return handler(argument)

        return Service(record_call, **limits)

    def arguments(self) -> list:
        return [argument for argument, _, _ in self._lines()]

    def most_at_once(self) -> int:
        events = [
            event
            for _, start, end in self._lines()
            for event in ((start, 1), (end, -1))
        ]
        return max(accumulate(delta for _, delta in sorted(events)))

    def _lines(self) -> list:
        return [json.loads(line) for line in self._path.read_text().splitlines()]
