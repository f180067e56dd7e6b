"""Predict email address validity with a model trained on paid verification results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.text import mail_domain
from lapsewatch.models import classifier
from lapsewatch.sources.stores import new_version


def address_features() -> dict[str, Column]:
    """Build features from ``email``, ``username`` and ``confirmed``, without external lookups."""
    email = F.col("email")
    domain = mail_domain(email)
    local_part = F.substring_index(email, "@", 1)
    case_transitions = F.regexp_count(local_part, F.lit("[a-z][A-Z]"))
    return {
        "domain": domain,
        "domain_suffix": F.regexp_extract(domain, r"\.(.*)", 1),
        "domain_prefix": F.regexp_extract(domain, r"\A([^.-]*)-", 1),
        "one_at_sign": F.regexp_count(email, F.lit("@")) == 1,
        "has_space": email.rlike(r"\s"),
        "has_tag": local_part.contains("+"),
        "scrambled_mailbox": case_transitions >= 3,
        "name_length": F.floor(F.length("username") / 8).cast("string"),
        "is_confirmed": F.col("confirmed"),
    }


def train_address_validity(
    subscribers: DataFrame, model_dir: str, hash_buckets: int = classifier.HASH_BUCKETS
) -> DataFrame:
    """Train on checked subscribers, save the model, and return ``p_valid`` for all subscribers.

    ``subset`` marks each row as ``train``, ``test`` (held out) or ``unlabelled``.
    """
    spark = subscribers.sparkSession
    features = address_features()
    subset_expr = f"IF(checked, IF({classifier.HOLDOUT_CONDITION}, 'test', 'train'), 'unlabelled')"
    dataset = subscribers.withColumns({**features, "subset": F.expr(subset_expr)})
    with new_version(spark, model_dir) as version_dir:
        train = dataset.filter("subset = 'train'")
        model = classifier.fit(
            train, list(features), "valid", version_dir, hash_buckets
        )
        scored = classifier.predict(model, dataset, "p_valid")
        classifier.report_loss(
            scored.filter("subset = 'test'"), "valid", "p_valid", version_dir
        )
    return scored.select("id", "subset", "p_valid")


def score_addresses(addresses: DataFrame, model_dir: str) -> DataFrame:
    """Add ``p_valid`` from the saved model to rows with email, username and confirmed."""
    model = classifier.load(
        classifier.latest_version(addresses.sparkSession, model_dir)
    )
    scored = classifier.predict(
        model, addresses.withColumns(address_features()), "p_valid"
    )
    return scored.select(*addresses.columns, "p_valid")
