"""Tests for the command-line interface."""

import pytest

from lapsewatch.cli import build_parser, main
from lapsewatch.functions.expiry import DAY
from lapsewatch.queries import DRY_RUN_AS_OF, billing
from lapsewatch.queries.reminders_sql import DELIVER_MESSAGES_SQL
from tests.support import assert_matches_sql, to_multiset


def test_mailing_and_delivery_end_to_end(spark, awkward_dir, tmp_path, capsys):
    common_args = ["--input", awkward_dir, "--output", str(tmp_path / "warehouse")]
    common_args += [
        "--as-of",
        str(DRY_RUN_AS_OF),
        "--validator",
        "lapsewatch.services:digest_accepts",
    ]
    main(["send_and_report", *common_args, "--concurrency", "2"])
    assert "finished" in capsys.readouterr().out

    transport_args = ["--transport", "lapsewatch.services:accept_every_message"]
    main(
        [
            "deliver_messages",
            *common_args,
            *transport_args,
            "--save",
            str(tmp_path / "receipts"),
        ]
    )
    receipts = spark.read.parquet(str(tmp_path / "receipts"))
    assert_matches_sql(receipts, awkward_dir, DELIVER_MESSAGES_SQL)


def test_options_are_passed_to_job(spark, awkward_dir, tmp_path):
    options = ["--include-fully-paid", "--max-failure-rate", "0.3"]
    main(
        [
            "reliable_accounts",
            "--input",
            awkward_dir,
            *options,
            "--save",
            str(tmp_path / "list"),
        ]
    )
    expected = billing.reliable_accounts(
        spark, awkward_dir, include_fully_paid=True, max_failure_rate=0.3
    )
    assert to_multiset(spark.read.parquet(str(tmp_path / "list"))) == to_multiset(
        expected
    )


def test_as_of_defaults_to_start_of_today():
    as_of = build_parser().parse_args(["count_ready", "--input", "tables"]).as_of
    assert as_of > DRY_RUN_AS_OF and as_of % DAY == 0


@pytest.mark.parametrize(
    "options, complaint",
    [
        ([], "required: --validator, --output"),
        (
            ["--output", "out", "--validator", "no.such:thing"],
            "cannot import no.such:thing",
        ),
    ],
)
def test_cli_does_not_fall_back_to_dry_run_defaults(capsys, options, complaint):
    with pytest.raises(SystemExit):
        main(["run_campaign", "--input", "tables", *options])
    assert complaint in capsys.readouterr().err
