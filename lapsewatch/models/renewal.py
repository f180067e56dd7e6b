"""Renewal prediction for reminded subscribers, trained on completed subscription terms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.expiry import DAY
from lapsewatch.models import classifier
from lapsewatch.models.address_validity import address_features
from lapsewatch.operators.jobs import usable_jobs
from lapsewatch.operators.renewals import with_renewed
from lapsewatch.operators.skew import find_hot_keys
from lapsewatch.sources.scratch import materialize
from lapsewatch.sources.stores import new_version


def train_renewal(
    jobs: DataFrame,
    subscribers: DataFrame,
    as_of: int,
    model_dir: str,
    hash_buckets: int = classifier.HASH_BUCKETS,
) -> DataFrame:
    """Train on terms that ended by ``as_of``, save the model, and return ``p_renew`` per term.

    Features come from each term's first job only, since later subscriber snapshots may leak the
    label. Terms that are still 'open' have no label.
    """
    snapshot = F.struct("as_of", "username", "confirmed", "checked", "valid", "email")
    terms = (
        usable_jobs(jobs)
        .filter(F.isnotnull("validts"))
        .groupBy("id", "validts")
        .agg(F.min_by(snapshot, F.struct("job_no", "as_of")).alias("first_job"))
        .select("id", "validts", "first_job.*")
    )
    subset_expr = f"IF(validts > {as_of}, 'open', IF({classifier.HOLDOUT_CONDITION}, 'test', 'train'))"
    features = _job_features()
    examples = materialize(
        with_renewed(terms, subscribers, find_hot_keys(jobs, "id", derive=usable_jobs))
        .withColumns({**features, "subset": F.expr(subset_expr)})
        .withColumn("renewed", F.expr("IF(subset = 'open', NULL, renewed)"))
        .select("id", "validts", "subset", "renewed", *features)
    )
    with new_version(jobs.sparkSession, model_dir) as version_dir:
        train_df = examples.filter("subset = 'train'")
        model = classifier.fit(
            train_df, list(features), "renewed", version_dir, hash_buckets
        )
        scored_df = classifier.predict(model, examples, "p_renew")
        classifier.report_loss(
            scored_df.filter("subset = 'test'"), "renewed", "p_renew", version_dir
        )
    return scored_df.drop(*features)


def score_jobs(jobs: DataFrame, model_dir: str) -> DataFrame:
    """Predict ``p_renew`` for each usable job using the latest model."""
    model = classifier.load(classifier.latest_version(jobs.sparkSession, model_dir))
    scored_df = classifier.predict(
        model, usable_jobs(jobs).withColumns(_job_features()), "p_renew"
    )
    return scored_df.select("job_no", "id", "validts", "p_renew")


def _job_features() -> dict[str, Column]:
    days_left = F.ceil(F.try_subtract("validts", "as_of") / DAY)
    return {
        **address_features(),
        "flags": F.concat_ws("/", "confirmed", "checked", "valid"),
        "days_left": days_left.cast("string"),
    }
