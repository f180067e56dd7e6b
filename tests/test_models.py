"""Test that models beat baselines on held-out rows, avoid label leakage, and can be reloaded."""

import math
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsewatch.models import address_validity, classifier, payment_failure, renewal
from lapsewatch.models.outliers import detect_payment_outliers
from lapsewatch.models.segments import segment_accounts
from lapsewatch.queries import DRY_RUN_AS_OF as NOW
from lapsewatch.queries import predictions, scoring
from lapsewatch.queries.shared_sql import DOMAIN, FAILED, PROFILES, VALID_JOBS
from lapsewatch.sources.readers import read_table, read_tables
from lapsewatch.sources.tables import ACCOUNTS, JOB_QUEUE, ORDERS, PAYMENTS, SUBSCRIBERS
from tests.support import assert_matches_sql, to_multiset, make_df, run_sql


def log_loss(labels_and_probabilities):
    return -np.mean(
        [math.log(p if label else 1 - p) for label, p in labels_and_probabilities]
    )


def baseline_log_loss(rows):
    """Return the test log loss of smoothed per-group positive rates for (id, group, label) rows."""
    counts = defaultdict(lambda: [1, 1])
    for row_id, group, label in rows:
        counts[group][label] += row_id % 5 != 0
    test_rows = [(group, label) for row_id, group, label in rows if row_id % 5 == 0]
    return log_loss(
        (label, counts[group][1] / sum(counts[group])) for group, label in test_rows
    )


def reported_loss(spark, model_dir):
    version = classifier.latest_version(spark, model_dir)
    return classifier.read_metrics(spark, version).first().test_log_loss


def collect_scores(df, *columns):
    return {tuple(row[:-1]): row[-1] for row in df.select(*columns).collect()}


def test_address_validity_beats_domain_baseline(spark, large_dir, warehouse):
    scored = predictions.predict_address_validity(
        spark, large_dir, output=warehouse.root
    )
    p_valid = collect_scores(scored, "id", "p_valid")
    checked = run_sql(
        large_dir, f"SELECT id, {DOMAIN}, valid FROM subscribers WHERE checked"
    )

    loss = log_loss(
        (valid, p_valid[row_id,]) for row_id, _, valid in checked if row_id % 5 == 0
    )
    assert loss < 0.95 * baseline_log_loss(checked)
    assert reported_loss(
        spark, warehouse.model_folder("address_validity")
    ) == pytest.approx(loss)


def test_address_scores_ignore_held_out_and_unchecked_verdicts(
    spark, awkward_dir, tmp_path
):
    subscribers = read_table(spark, awkward_dir, SUBSCRIBERS)
    flipped = subscribers.withColumn(
        "valid", F.expr("valid = (checked AND id % 5 <> 0)")
    )
    trained = address_validity.train_address_validity(subscribers, str(tmp_path))
    address_validity.train_address_validity(flipped, str(tmp_path))
    reloaded = address_validity.score_addresses(
        subscribers.drop("valid", "checked"), str(tmp_path)
    )

    subset_sql = "SELECT id, if(checked, if(id % 5 = 0, 'test', 'train'), 'unlabelled') AS subset"
    assert_matches_sql(
        trained.drop("p_valid"), awkward_dir, f"{subset_sql} FROM subscribers"
    )
    expected = collect_scores(trained, "id", "p_valid")
    assert collect_scores(reloaded, "id", "p_valid") == pytest.approx(expected)
    assert all(0 < p < 1 for p in expected.values())


def test_payment_failure_beats_pay_system_baseline(spark, sample_dir, warehouse):
    scored = predictions.predict_payment_failure(
        spark, sample_dir, output=warehouse.root
    )
    payments = run_sql(
        sample_dir, f"SELECT id, lower(pay_system), {FAILED} FROM payments"
    )

    loss = log_loss(scored.select("failed", "p_failed").collect())
    assert loss < 0.95 * baseline_log_loss(payments)
    assert reported_loss(
        spark, warehouse.model_folder("payment_failure")
    ) == pytest.approx(loss)


def test_payment_scores_ignore_held_out_statuses_and_paid_flags(
    spark, awkward_dir, tmp_path
):
    orders, payments = read_tables(spark, awkward_dir, ORDERS, PAYMENTS)
    trained = payment_failure.train_payment_failure(orders, payments, str(tmp_path))
    payment_failure.train_payment_failure(
        orders.withColumn("payed", ~F.col("payed")),
        payments.withColumn("status", F.expr("IF(id % 5 = 0, 'failed', status)")),
        str(tmp_path),
    )
    held_out = payments.filter("id % 5 = 0").drop("status")
    reloaded = payment_failure.score_payments(orders, held_out, str(tmp_path))

    labels_sql = f"SELECT id, {FAILED} AS failed FROM payments WHERE id % 5 = 0"
    assert_matches_sql(trained.drop("p_failed"), awkward_dir, labels_sql)
    expected = collect_scores(trained, "id", "p_failed")
    assert collect_scores(reloaded, "id", "p_failed") == pytest.approx(expected)
    assert all(0 < p < 1 for p in expected.values())


def test_renewal_beats_global_baseline(spark, large_dir, warehouse):
    scored = predictions.predict_renewal(spark, large_dir, output=warehouse.root)
    labelled = scored.filter("subset <> 'open'").collect()

    loss = log_loss(
        (row.renewed, row.p_renew) for row in labelled if row.subset == "test"
    )
    assert loss < 0.95 * baseline_log_loss(
        [(row.id, "all", row.renewed) for row in labelled]
    )
    assert reported_loss(spark, warehouse.model_folder("renewal")) == pytest.approx(
        loss
    )


def test_renewal_scores_use_first_job_per_term(spark, awkward_dir, tmp_path):
    jobs, subscribers = read_tables(spark, awkward_dir, JOB_QUEUE, SUBSCRIBERS)
    trained = renewal.train_renewal(jobs, subscribers, NOW, str(tmp_path))
    renewal.train_renewal(jobs, subscribers.filter("id % 5 <> 0"), NOW, str(tmp_path))
    per_job = renewal.score_jobs(jobs, str(tmp_path)).filter("validts IS NOT NULL")
    reloaded = per_job.groupBy("id", "validts").agg(
        F.min_by("p_renew", "job_no").alias("p_renew")
    )

    terms_sql = f"""WITH {VALID_JOBS}
        SELECT DISTINCT id, j.validts,
            if(j.validts > {NOW}, 'open', if(id % 5 = 0, 'test', 'train')) AS subset,
            if(subset = 'open', NULL, coalesce(s.validts > j.validts, false)) AS renewed
        FROM usable j LEFT JOIN subscribers s USING (id) WHERE j.validts IS NOT NULL"""
    assert_matches_sql(trained.drop("p_renew"), awkward_dir, terms_sql)
    columns = "id", "validts", "p_renew"
    assert collect_scores(reloaded, *columns) == pytest.approx(
        collect_scores(trained, *columns)
    )


@pytest.mark.parametrize(
    "train, score, expected",
    [
        (
            predictions.predict_address_validity,
            scoring.score_signups,
            "SELECT row_no FROM subscriber_imports WHERE email IS NOT NULL",
        ),
        (
            predictions.predict_payment_failure,
            scoring.score_payment_imports,
            "SELECT row_no FROM payment_imports",
        ),
        (
            predictions.predict_renewal,
            scoring.score_queued_jobs,
            f"WITH {VALID_JOBS} SELECT job_no FROM usable",
        ),
    ],
    ids=["signups", "payments", "jobs"],
)
def test_saved_model_scores_raw_feeds(
    spark, awkward_dir, tmp_path, train, score, expected
):
    with pytest.raises(FileNotFoundError, match="no model has been trained"):
        score(spark, awkward_dir, models=str(tmp_path))
    train(spark, awkward_dir, output=str(tmp_path))
    rows = score(spark, awkward_dir, models=str(tmp_path)).collect()
    assert to_multiset(row[:1] for row in rows) == to_multiset(
        run_sql(awkward_dir, expected)
    )
    assert all(0 < row[-1] < 1 for row in rows)


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_accounts_are_assigned_to_nearest_centroid(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    segmented = predictions.segment_accounts(spark, data_dir)
    features_sql = f"""WITH {PROFILES}
        SELECT id, paid_orders + unpaid_orders AS order_count,
            paid_orders / order_count AS paid_share, failed_payments / total_payments failure_rate
        FROM profiles"""
    assert_matches_sql(segmented.drop("segment"), data_dir, features_sql)

    rows = segmented.collect()
    points = np.array(
        [(math.log(r.order_count), r.paid_share, r.failure_rate) for r in rows]
    )
    points, segments = points / points.std(axis=0), np.array(
        [row.segment for row in rows]
    )
    assert set(segments) == {1, 2, 3, 4}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in (1, 2, 3, 4)]
    )
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) + 1
    assert (nearest == segments).mean() >= 0.99


@pytest.mark.parametrize("kinds", [1, 2, 4])
def test_few_distinct_profiles_get_one_segment_each(spark, kinds):
    profiles = spark.range(500).selectExpr(
        "id",
        "2L AS paid_orders",
        "1L AS unpaid_orders",
        "1000L AS total_payments",
        f"IF(id < {kinds}, pow(id, 6), 0) AS failed_payments",
    )
    segments = (
        segment_accounts(profiles)
        .select("failure_rate", "segment")
        .distinct()
        .collect()
    )
    assert [row.segment for row in sorted(segments)] == list(range(1, kinds + 1))


def test_card_testing_flags_injected_fraud_but_not_high_volume_accounts(
    spark, sample_dir
):
    # The two fraudulent accounts are synthetic.
    rng, first_id = random.Random(5), 10**9
    probes = [(first_id, Decimal("1.00"), "card") for _ in range(25)]
    probes += [
        (first_id + 1, Decimal(500), f"system{rng.randrange(8)}") for _ in range(25)
    ]
    fraud_dfs = (
        make_df(spark, ACCOUNTS, [(first_id, "prober"), (first_id + 1, "hopper")]),
        make_df(
            spark,
            ORDERS,
            [(first_id + n, first_id + n, Decimal(500), False) for n in (0, 1)],
        ),
        make_df(
            spark,
            PAYMENTS,
            [(first_id + n, *row, "failed") for n, row in enumerate(probes)],
        ),
    )
    sample_dfs = read_tables(spark, sample_dir, ACCOUNTS, ORDERS, PAYMENTS)
    tables = [
        sample_df.union(fraud_df) for sample_df, fraud_df in zip(sample_dfs, fraud_dfs)
    ]
    flagged = {row.id: row for row in detect_payment_outliers(*tables).collect()}

    assert (
        flagged[first_id].card_testing and "tiny_amounts" in flagged[first_id].reasons
    )
    assert (
        flagged[first_id + 1].card_testing
        and "hopping" in flagged[first_id + 1].reasons
    )
    assert len(flagged) < 0.03 * sample_dfs[0].count()
    assert not any(
        flagged[high_volume_id].card_testing
        for high_volume_id in (1, 2)
        if high_volume_id in flagged
    )
