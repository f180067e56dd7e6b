"""Test the external provider and worker log audits on small synthetic event histories."""

from lapsewatch.queries import DRY_RUN_AS_OF as NOW
from lapsewatch.queries import operations, upkeep
from lapsewatch.sources.tables import (
    DELIVERY_RECEIPTS,
    EMAIL_VERDICTS,
    SUBSCRIBERS,
    WORKER_LOGS,
)
from tests.support import to_multiset, write_tables


def to_epoch_micros(offset_seconds):
    return (NOW + offset_seconds) * 1_000_000


def log(*messages):
    lines = [
        f"01.01.2024 00:00:{second:02d} | {msg}" for second, msg in enumerate(messages)
    ]
    return [
        ("2024-01-01-worker-1.log", line_no, line)
        for line_no, line in enumerate(lines, 1)
    ]


def test_detects_outages_even_at_low_volume(spark, tmp_path):
    attempts = [
        (10, "sent"),
        (20, "failed"),
        (600, None),
        (4000, "failed"),
        (4300, "sent"),
    ]
    attempts += [(1200 + n, "failed" if n else "sent") for n in range(10)]
    receipts = [
        (n, NOW, n, status, to_epoch_micros(second))
        for n, (second, status) in enumerate(attempts)
    ]
    data_dir = write_tables(tmp_path, {DELIVERY_RECEIPTS: receipts * 2})
    assert to_multiset(operations.delivery_outages(spark, data_dir)) == to_multiset(
        [
            (NOW, NOW + 600, NOW + 1800, 11, 10, True),
            (NOW, NOW + 3600, NOW + 4200, 1, 1, False),
        ]
    )


def test_both_outages_are_conclusive_at_smallest_scale_factor(spark, data_root):
    outages = operations.delivery_outages(spark, str(data_root / "sf0.001"))
    assert to_multiset(
        outages.filter("conclusive")[["attempts", "failed"]]
    ) == to_multiset([(32, 30), (14, 12)])


def test_job_that_crashes_after_sending_is_unconfirmed(spark, tmp_path):
    lines = log(
        *("#1 processing", "Mailed a@x text: hi"),
        *("#2 processing", "Mailed b@x text: hi", "#2 done"),
        *("#3 processing", "Mailed c@x text: hi", "#3 done"),
        *("#4 processing", "Mailed d@x text: hi", "#4 done"),
        "#5 processing",
    )
    responses = [(2, "failed"), (2, "sent"), (3, "failed"), (3, None), (4, None)]
    receipts = [
        (n, NOW, *response, to_epoch_micros(n)) for n, response in enumerate(responses)
    ]
    data_dir = write_tables(tmp_path, {WORKER_LOGS: lines, DELIVERY_RECEIPTS: receipts})
    assert to_multiset(operations.unconfirmed_sends(spark, data_dir)) == to_multiset(
        ("2024-01-01", *row)
        for row in [(1, "no_receipt"), (3, "refused"), (4, "no_answer")]
    )


def test_only_contradictory_verdicts_are_conflicts(spark, tmp_path):
    responses = [(1, True, 9), (1, False, 5), (1, False, 6), (2, True, 1), (2, None, 2)]
    responses += [(3, True, 7), (3, False, 7)]
    rows = [
        (n, subscriber_id, verdict, to_epoch_micros(second))
        for n, (subscriber_id, verdict, second) in enumerate(responses)
    ]
    data_dir = write_tables(tmp_path, {EMAIL_VERDICTS: rows * 2})
    conflicts = operations.verdict_conflicts(spark, data_dir)
    assert to_multiset(conflicts) == to_multiset([(1, 1, 2, True), (3, 1, 1, False)])


def test_verdict_recovery_uses_only_finished_jobs_and_is_idempotent(
    spark, tmp_path, warehouse
):
    lines = log(
        *(
            "#1 processing",
            "Checked 1@x",
            "Checked other@x",
            "Mailed 1@x text: hi",
            "#1 done",
        ),
        *("#2 processing", "Checked 2@x", "#2 done", "Mailed 2@x text: too late"),
        *("#3 processing", "Checked 3@x", "#9 done"),
        *("#4 processing", "Checked old@x", "#4 done"),
        *("#5 processing", "Checked 5@x", "#5 done"),
    )
    subscribers = [
        (n, f"name{n}", None, False, n == 5, n != 1, f"{n}@x") for n in range(1, 6)
    ]
    data_dir = write_tables(
        tmp_path / "in", {WORKER_LOGS: lines * 2, SUBSCRIBERS: subscribers}
    )
    for expected in ([(1, True, NOW + 1), (2, False, NOW + 6)], []):
        recovered = upkeep.recover_logged_verdicts(
            spark, data_dir, output=warehouse.root
        )
        assert to_multiset(recovered) == to_multiset(expected)

    table = warehouse.table(SUBSCRIBERS)
    flags = [
        (1, True, True),
        (2, True, False),
        (3, False, True),
        (4, False, True),
        (5, True, True),
    ]
    assert to_multiset(table.read().select("id", "checked", "valid")) == to_multiset(
        flags
    )
    assert table.superseded() == []
