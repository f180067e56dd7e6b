"""Synthetic subscriber data for development and load testing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.draws import (
    bernoulli_trial,
    random_distinct_chars,
    random_bits,
)
from lapsewatch.functions.expiry import DAY

# Generator settings: flag probabilities, name length and time to expiry.
CONFIRMED_SHARE = 0.15
VALID_SHARE_OF_UNCONFIRMED = 0.06
CHECKED_SHARE = 0.5
NAME_LENGTH = 32
MAX_SECONDS_TO_EXPIRY = 3 * DAY

_ROWS_PER_TASK = 2_000_000


def generate_subscribers(
    spark: SparkSession, last_id: int, as_of: int, seed: int = 42, first_id: int = 1
) -> DataFrame:
    """Generate subscribers with ids from ``first_id`` to ``last_id`` inclusive.

    A row's random values depend only on its id and the seed. Every confirmed email is valid, and
    only subscribers with a valid email have a subscription.
    """
    num_partitions = max(
        spark.sparkContext.defaultParallelism, (last_id - first_id) // _ROWS_PER_TASK
    )
    fields = ("username", "email", "confirmed", "checked", "valid")
    random_df = spark.range(
        first_id, max(last_id + 1, first_id), numPartitions=num_partitions
    ).select(
        "id", *(random_bits(seed, field, F.col("id")).alias(field) for field in fields)
    )
    is_confirmed = bernoulli_trial(random_df.confirmed, CONFIRMED_SHARE)
    is_valid = is_confirmed | bernoulli_trial(
        random_df.valid, VALID_SHARE_OF_UNCONFIRMED
    )
    local_part = random_distinct_chars(random_df.email, NAME_LENGTH)
    return random_df.select(
        "id",
        random_distinct_chars(random_df.username, NAME_LENGTH).alias("username"),
        F.when(is_valid, as_of + MAX_SECONDS_TO_EXPIRY)
        .otherwise(0)
        .cast("bigint")
        .alias("validts"),
        is_confirmed.alias("confirmed"),
        bernoulli_trial(random_df.checked, CHECKED_SHARE).alias("checked"),
        is_valid.alias("valid"),
        F.concat(local_part, F.lit("@example.com")).alias("email"),
    )
