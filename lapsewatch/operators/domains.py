"""Mailing list quality analysis by email domain."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.draws import random_bits
from lapsewatch.functions.statuses import was_sent
from lapsewatch.functions.text import mail_domain


def domain_deliverability(subscribers: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute the validity rate of checked addresses and the send success rate per domain.

    Receipts are attributed to the subscriber's current address.
    """
    attempts = (
        receipts.select(
            "receipt_no", F.col("subscriber_id").alias("id"), was_sent().alias("sent")
        )
        .distinct()
        .groupBy("id")
        .agg(F.count("*").alias("attempts"), F.count_if("sent").alias("sent"))
    )
    return (
        _with_domain(subscribers)
        .join(attempts, "id", "left")
        .groupBy("domain")
        .agg(
            F.count("*").alias("addresses"),
            F.count_if("checked").alias("checked_addresses"),
            F.expr(
                "try_divide(count_if(checked AND valid), count_if(checked)) AS valid_rate"
            ),
            F.expr("coalesce(sum(attempts), 0) AS attempts"),
            F.expr("try_divide(sum(sent), sum(attempts)) AS sent_rate"),
        )
    )


def domain_typo_suggestions(
    subscribers: DataFrame, common_percent: int = 1, max_distance: int = 2
) -> DataFrame:
    """Suggest a common domain within ``max_distance`` edits for unchecked addresses on rare domains.

    A domain is common if at least ``common_percent`` percent of subscribers use it. There are at
    most 100 such domains, so they are inlined as an array literal to avoid shuffling the
    addresses. Ties in edit distance go to the more frequent domain.
    """
    if not 1 <= common_percent <= 100:
        raise ValueError("common_percent must be between 1 and 100")
    addresses = _with_domain(subscribers).filter("domain <> ''")
    common_domain_rows = (
        addresses.groupBy("domain")
        .count()
        .filter(F.col("count") * 100 >= subscribers.count() * common_percent)
        .orderBy(F.desc("count"), "domain")
        .take(100 // common_percent)
    )
    common_domains = F.lit([row.domain for row in common_domain_rows]).cast(
        "array<string>"
    )

    def score_candidate(suggestion: Column, rank: Column) -> Column:
        distance = F.levenshtein("domain", suggestion, max_distance)
        return F.struct(
            distance.alias("distance"), rank, suggestion.alias("suggestion")
        )

    matches = F.filter(
        F.transform(common_domains, score_candidate),
        lambda match: match["distance"] >= 0,
    )
    best_match = F.slice(F.sort_array(matches), 1, 1)
    return (
        addresses.filter(
            ~F.col("checked") & ~F.array_contains(common_domains, F.col("domain"))
        )
        .select("id", "domain", F.explode(best_match).alias("match"))
        .select("id", "domain", "match.suggestion", "match.distance")
    )


def sample_unchecked_addresses(
    subscribers: DataFrame, per_domain: int = 20, seed: int = 42
) -> DataFrame:
    """Sample unchecked addresses uniformly within each domain, with inverse-probability weights.

    Spark's window group limit also applies the rank filter before the shuffle, so each input
    partition shuffles at most ``per_domain`` rows per domain.
    """
    conf = subscribers.sparkSession.conf
    group_limit = int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold"))
    if not 1 <= per_domain <= group_limit:
        raise ValueError(
            f"per_domain must be between 1 and the window group limit, {group_limit}"
        )
    unchecked_df = _with_domain(subscribers.filter(~F.col("checked")))
    sample_window = Window.partitionBy("domain").orderBy(
        random_bits(seed, "sample", F.col("id")), "id"
    )
    ranked_df = unchecked_df.withColumn("place", F.row_number().over(sample_window))
    domain_size = F.count("*")
    weight = domain_size / F.least(domain_size, F.lit(per_domain))
    weights = unchecked_df.groupBy("domain").agg(weight.alias("weight"))
    sample = ranked_df.filter(F.col("place") <= per_domain).join(weights, "domain")
    return sample.select("id", "domain", "weight")


def _with_domain(subscribers: DataFrame) -> DataFrame:
    return subscribers.withColumn("domain", mail_domain(F.col("email")))
