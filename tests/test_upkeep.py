"""Test that loads, deletes, snapshots and seeding are correct and idempotent."""

import math
import unicodedata
from collections import Counter
from decimal import Decimal
from itertools import product
from unittest.mock import Mock

import pytest

from lapsewatch.operators import integrity
from lapsewatch.operators.synthetic import generate_subscribers
from lapsewatch.plans import loads, maintenance
from lapsewatch.queries import DRY_RUN_AS_OF as NOW
from lapsewatch.queries import upkeep
from lapsewatch.queries import upkeep_sql as sql
from lapsewatch.sources import tables
from lapsewatch.sources.readers import read_table, scan_table
from lapsewatch.sources.stores import VersionedTable
from lapsewatch.sources.warehouse import Warehouse
from tests.awkward_rows import TABLES
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    to_multiset,
    make_df,
    run_sql,
    write_tables,
)


@pytest.fixture
def in_place(tmp_path):
    """Return a directory of test tables to use as both job input and output."""
    return write_tables(tmp_path / "tables", TABLES)


def inject_write_failure(patch, table):
    original_write = VersionedTable.write

    def write_or_crash(target, df, **options):
        if target.path.endswith(f"/{table.name}"):
            raise SimulatedCrash
        return original_write(target, df, **options)

    patch.setattr(VersionedTable, "write", write_or_crash)


def test_rejected_signups_are_quarantined_with_reason(spark, warehouse):
    existing_rows = [(7, "Ann", None, True, True, True, "ann@x")]
    signups = [
        (1, "ANN", "new@x", None, "0"),
        (2, "bob", "NEW@x", None, "0"),
        (3, "cy", "cy@x", "soon", "0"),
        (4, "Cy", "cy@x", "-5", "1"),
        (5, "", "", None, "0"),
    ]
    imports_df = make_df(spark, tables.SUBSCRIBER_IMPORTS, signups)
    subscribers_df = make_df(spark, tables.SUBSCRIBERS, existing_rows)
    result_df = loads.load_subscribers(
        subscribers_df, imports_df, warehouse, load_id="a"
    )

    inserted_rows = [
        (8, "Cy", -5, True, False, False, "cy@x"),
        (9, "", None, False, False, False, ""),
    ]
    assert to_multiset(result_df) == to_multiset(existing_rows + inserted_rows)
    reasons = ["username_taken", "email_taken", "bad_value"]
    rejected_rows = [(*row, reason, "a") for row, reason in zip(signups, reasons)]
    assert to_multiset(
        warehouse.quarantine(tables.SUBSCRIBER_IMPORTS).read()
    ) == to_multiset(rejected_rows)


@pytest.mark.parametrize(
    "job, statement",
    [
        (upkeep.load_subscribers, sql.LOAD_SUBSCRIBERS_SQL),
        (upkeep.upsert_payments, sql.UPSERT_PAYMENTS_SQL),
        (upkeep.apply_verdicts, sql.APPLY_VERDICTS_SQL),
        (upkeep.cascade_delete, sql.CASCADE_DELETE_SQL),
    ],
    ids=["load", "upsert", "verdicts", "delete"],
)
def test_in_place_job_is_idempotent(spark, in_place, job, statement):
    job(spark, in_place, output=in_place)
    assert_matches_sql(job(spark, in_place, output=in_place), in_place, statement)


def test_billing_load_recovers_from_crash_between_table_writes(
    spark, in_place, monkeypatch
):
    options = {"load_id": "monday", "output": in_place}
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_write_failure(patch, tables.PAYMENTS)
        upkeep.load_orders_and_payments(spark, in_place, **options)
    outcomes_df = upkeep.load_orders_and_payments(spark, in_place, **options)
    assert_matches_sql(outcomes_df, in_place, sql.LOAD_ORDERS_AND_PAYMENTS_SQL)

    rerun_df = upkeep.load_orders_and_payments(spark, in_place, output=in_place)
    assert rerun_df.filter("outcome = 'loaded'").count() == 0
    for source, target, trailing_columns in (
        (tables.ORDER_IMPORTS, tables.ORDERS, "payed = '1'"),
        (tables.PAYMENT_IMPORTS, tables.PAYMENTS, "pay_system, status"),
    ):
        expected_sql = f"""
            SELECT * FROM {target.name} UNION ALL
            SELECT id, {target.columns[1]}, try_cast(amount AS DECIMAL(10, 2)), {trailing_columns}
            FROM {source.name} JOIN ({sql.LOAD_ORDERS_AND_PAYMENTS_SQL}) USING (row_no)
            WHERE table_name = '{source.name}' AND outcome = 'loaded'"""
        assert_matches_sql(read_table(spark, in_place, target), in_place, expected_sql)


def test_upsert_quarantines_invalid_rows_unchanged(spark, in_place):
    upkeep.upsert_payments(spark, in_place, output=in_place)
    quarantined_df = (
        Warehouse(spark, in_place).quarantine(tables.PAYMENT_IMPORTS).read()
    )
    invalid_rows_sql = f"""SELECT * FROM payment_imports WHERE row_no IN (
        SELECT row_no FROM ({sql.COLUMN_VIOLATIONS_SQL}) WHERE table_name = 'payment_imports')"""
    assert_matches_sql(
        quarantined_df.drop("reason", "load_id"), in_place, invalid_rows_sql
    )


def test_interrupted_cascade_delete_creates_no_orphans(spark, in_place, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_write_failure(patch, tables.ACCOUNTS)
        upkeep.cascade_delete(spark, in_place, output=in_place)
    existing_orphans = to_multiset(run_sql(in_place, sql.ORPHAN_ROWS_SQL))
    assert to_multiset(upkeep.orphan_rows(spark, in_place)) <= existing_orphans

    remaining_df = upkeep.cascade_delete(spark, in_place, output=in_place)
    assert_matches_sql(remaining_df, in_place, sql.CASCADE_DELETE_SQL)
    for table in (tables.ACCOUNTS, tables.ORDERS, tables.PAYMENTS):
        assert to_multiset(read_table(spark, in_place, table)) < to_multiset(
            TABLES[table]
        )


def compute_control_totals(table, rows):
    ids = [row[0] for row in rows]
    cells = [cell for row in rows for cell in row]
    amounts = [cell for cell in cells if isinstance(cell, Decimal)]
    return (
        (
            table.name,
            len(rows),
            min(ids, default=None),
            max(ids, default=None),
            cells.count(None),
        )
        + (sum(len(cell) for cell in cells if isinstance(cell, str)),)
        + (sum(amounts) if amounts else None,)
    )


@pytest.mark.parametrize("source_format", ["parquet", "orc", "json", "csv"])
def test_snapshot_matches_source_exactly(spark, tmp_path, warehouse, source_format):
    no_trim_options = {
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    for table in tables.OPERATIONAL_TABLES:
        source_df = (
            make_df(spark, table, TABLES[table])
            .select(*reversed(table.columns))
            .coalesce(1)
        )
        writer = source_df.write.format(source_format).options(
            header="true", escape='"', **no_trim_options
        )
        writer.save(str(tmp_path / f"{table.name}.{source_format}"))
    options = {"source_format": source_format, "output": warehouse.root}
    totals_df = upkeep.snapshot_tables(spark, str(tmp_path), **options)

    for table in tables.OPERATIONAL_TABLES:
        assert to_multiset(read_table(spark, warehouse.root, table)) == to_multiset(
            TABLES[table]
        )
    assert to_multiset(totals_df) == to_multiset(
        compute_control_totals(t, TABLES[t]) for t in tables.OPERATIONAL_TABLES
    )


def test_new_snapshot_replaces_previous_snapshot(
    spark, awkward_dir, empty_dir, warehouse
):
    upkeep.snapshot_tables(spark, awkward_dir, output=warehouse.root)
    totals_df = upkeep.snapshot_tables(spark, empty_dir, output=warehouse.root)
    assert to_multiset(totals_df) == to_multiset(
        compute_control_totals(table, []) for table in tables.OPERATIONAL_TABLES
    )
    assert warehouse.table(tables.PAYMENTS).read().count() == 0


def test_source_schema_mismatch_raises_descriptive_error(spark, tmp_path):
    (source := tmp_path / "accounts.csv").write_text("id,username\nseven,ann\n")
    with pytest.raises(
        Exception, match="accounts.id is declared bigint but holds seven"
    ):
        scan_table(spark, str(source), tables.ACCOUNTS, "csv").collect()
    with pytest.raises(
        ValueError, match=r"lacks the declared columns \['user_id', 'amount'"
    ):
        scan_table(spark, str(source), tables.ORDERS, "csv")


def test_jdbc_read_is_partitioned_by_id_range(spark):
    # No database is needed: the session is mocked and the JDBC URL is a placeholder.
    mock_spark = Mock(**{"sparkContext.defaultParallelism": 400})
    mock_spark.read.load.side_effect = [
        spark.sql("SELECT 3, 900"),
        spark.sql("SELECT 'ann' AS USERNAME, CAST(3 AS DECIMAL(20, 0)) AS ID"),
    ]
    accounts_df = scan_table(
        mock_spark, "shop.accounts", tables.ACCOUNTS, "jdbc", url="jdbc:none"
    )

    assert accounts_df.dtypes == [
        ("id", "bigint"),
        ("username", "string"),
    ] and accounts_df.first() == (3, "ann")
    partition_options = {
        "partitionColumn": "id",
        "lowerBound": 3,
        "upperBound": 900,
        "numPartitions": 16,
    }
    mock_spark.read.load.assert_called_with(
        format="jdbc", dbtable="shop.accounts", url="jdbc:none", **partition_options
    )


def test_conform_rows_requires_columns_without_defaults(spark):
    with pytest.raises(ValueError, match="subscribers.email has no default"):
        integrity.conform_rows(
            spark.sql("SELECT 'ann' AS username"), tables.SUBSCRIBERS
        )


def test_accent_folding_matches_unicode_normalization(spark):
    def fold_case_and_accents(text):
        decomposed = unicodedata.normalize("NFD", text.lower())
        return "".join(
            char for char in decomposed if unicodedata.category(char) != "Mn"
        )

    names = [
        "É",
        "e\u0301",
        "e",
        "e",
        "e ",
        "İ",
        "i",
        "Й",
        "и",
        "ø",
        "o",
        "ΟΔΌΣ",
        "οδος",
    ]
    names += ["\ud55c", "\u1112\u1161\u11ab", "\u0301", ""]
    spelling_counts = Counter(
        fold_case_and_accents(name) for name in {name.lower() for name in names}
    )
    row_counts = Counter(map(fold_case_and_accents, names))
    names_df = spark.createDataFrame(
        [(name,) for name in [*names, None]], "name string"
    )
    assert to_multiset(
        integrity.accent_insensitive_duplicates(names_df, ["name"])
    ) == to_multiset(
        ("name", folded, row_counts[folded], count)
        for folded, count in spelling_counts.items()
        if count > 1
    )


def test_seeded_rows_have_expected_format_and_distribution(spark, empty_dir):
    rows = upkeep.seed_subscribers(spark, empty_dir).collect()

    assert sorted(row.id for row in rows) == list(range(1, 10_001))
    names = [row.username for row in rows] + [
        r.email.removesuffix("@example.com") for r in rows
    ]
    assert all(len(name) == len(set(name)) == 32 and name.isalnum() for name in names)
    assert len({name.lower() for name in names}) == 20_000
    assert len({name[0] for name in names}) == len(set("".join(names))) == 62
    assert all(row.validts == (1_704_326_400 if row.valid else 0) for row in rows)
    counts = Counter((row.confirmed, row.valid, row.checked) for row in rows)
    for confirmed, valid, checked in product([False, True], repeat=3):
        probability = 0.5 * (
            0.15 * valid if confirmed else 0.85 * (0.06 if valid else 0.94)
        )
        stddev = math.sqrt(10_000 * probability * (1 - probability))
        assert (
            abs(counts[confirmed, valid, checked] - 10_000 * probability) <= 5 * stddev
        )


def test_incremental_seeding_matches_single_run(spark, warehouse):
    for n in (30, 100, 100):
        seeded_df = maintenance.seed_subscribers(warehouse, n, NOW)
    assert to_multiset(seeded_df) == to_multiset(generate_subscribers(spark, 100, NOW))
    assert not to_multiset(seeded_df) & to_multiset(
        generate_subscribers(spark, 100, NOW, seed=43)
    )


def test_seeding_writes_nothing_on_unique_key_violation(spark, warehouse):
    second_subscriber = generate_subscribers(spark, 2, NOW, first_id=2).first()
    conflicting_rows = [
        (1, second_subscriber.username.upper(), None, False, False, False, "a@x")
    ]
    warehouse.table(tables.SUBSCRIBERS).write(
        make_df(spark, tables.SUBSCRIBERS, conflicting_rows)
    )
    with pytest.raises(
        maintenance.IntegrityError, match="username breaks the rule unique"
    ):
        maintenance.seed_subscribers(warehouse, 5, NOW)
    assert to_multiset(warehouse.table(tables.SUBSCRIBERS).read()) == to_multiset(
        conflicting_rows
    )
