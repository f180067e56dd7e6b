"""Test versioned, append-only and upsert tables, and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from lapsewatch.sources.scratch import get_checkpoint_dir, stage
from lapsewatch.sources.stores import (
    AppendOnlyTable,
    UpsertTable,
    VersionedTable,
    min_max_filter,
)
from tests.support import SimulatedCrash, to_multiset


def ids(df):
    return sorted(row.id for row in df.collect())


def test_table_can_be_overwritten_from_its_own_data(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert not table.exists() and table.read().dtypes == [("id", "bigint")]
    table.write(spark.range(2), label="first")
    table.write(table.read().selectExpr("id + 10 AS id"))
    assert ids(table.read()) == [10, 11]
    assert table.has("first") and not table.has("firs")
    assert [Path(version_dir).name for version_dir in table.superseded()] == [
        "v00000001-first"
    ]


def test_failed_write_preserves_previous_version(spark, tmp_path):
    def fail_verification(_):
        raise SimulatedCrash

    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.write(spark.range(2))
    with pytest.raises(Exception, match="disk on fire"):
        table.write(
            spark.range(8).selectExpr(
                "IF(id < 7, id, raise_error('disk on fire')) AS id"
            )
        )
    with pytest.raises(SimulatedCrash):
        table.write(spark.range(5), label="refused", verify=fail_verification)
    assert ids(table.read()) == [0, 1] and not table.has("refused")
    assert ids(table.write(spark.range(3))) == ids(table.read()) == [0, 1, 2]


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint", ["run"])
    for run in (1, 2, 11):
        table.write(spark.range(run * 10, run * 10 + 2), run=run)
    table.write(spark.range(7, 8), run=1)
    table.write(spark.range(0), run=2)
    assert ids(table.read()) == [7, 110, 111]
    assert ids(table.read(run=[1, 2])) == [7]
    with pytest.raises(ValueError, match="must name"):
        table.write(spark.range(1))
    with pytest.raises(ValueError, match="folder name"):
        table.write(spark.range(1), run="../elsewhere")


@pytest.mark.parametrize("pruned", [False, True])
def test_append_missing_skips_existing_keys(spark, tmp_path, pruned):
    table = AppendOnlyTable(spark, str(tmp_path / "ledger"), "id bigint")
    for start, end in [(0, 3), (2, 5), (2, 5), (0, 0)]:
        df = spark.range(start, end)
        table.append_missing(df, ["id"], min_max_filter(df, "id") if pruned else None)
    assert ids(table.read()) == [0, 1, 2, 3, 4]


def test_upsert_replaces_all_rows_for_key_across_compactions_and_replays(
    spark, tmp_path
):
    schema = "id bigint, value string"
    table = UpsertTable(spark, str(tmp_path), schema, ["id"], fold_every=3)
    table.start_from(spark.createDataFrame([(0, "base"), (1, "base")], schema))
    expected = [(0, "base"), (1, "base")]
    for batch_id in range(5):
        previous, key = expected, 1 + batch_id % 2
        updates = [(key, f"{batch_id}.{n}") for n in range(1 + batch_id % 3)]
        table.upsert(spark.createDataFrame([(9, "first try")], schema), batch_id)
        table.upsert(spark.createDataFrame(updates, schema), batch_id)
        expected = [row for row in previous if row[0] != key] + updates
        assert to_multiset(table.read()) == to_multiset(expected)
        assert to_multiset(table.read(before=batch_id)) == to_multiset(previous)


def test_stage_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        str(checkpoint_dir) in path for path in stage(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
