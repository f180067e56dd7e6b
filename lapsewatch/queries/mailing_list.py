"""Reports on the size, quality and cost of the mailing list."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators import budgeting, domains, estimates
from lapsewatch.plans.archives import archive_reach
from lapsewatch.plans.campaign import Campaign, resolve_run_outcomes
from lapsewatch.queries import DRY_RUN_AS_OF
from lapsewatch.services import DRY_RUN_VALIDATOR, Service
from lapsewatch.sources.readers import read_table, read_tables
from lapsewatch.sources.tables import DELIVERY_RECEIPTS, SUBSCRIBERS
from lapsewatch.sources.warehouse import Warehouse


def reminder_forecast(
    spark: SparkSession, data_dir: str, *, as_of: int = DRY_RUN_AS_OF, days: int = 30
) -> DataFrame:
    """Forecast the audience size and validation budget for upcoming daily runs."""
    return budgeting.reminder_forecast(
        read_table(spark, data_dir, SUBSCRIBERS), as_of, days
    )


def validation_policy_costs(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: int = DRY_RUN_AS_OF,
    validator: Service = DRY_RUN_VALIDATOR,
    output: str | None = None,
) -> DataFrame:
    """Compare the costs of validating all addresses, only unconfirmed ones, or none.

    Requires the current run's verdicts. These are cached, so the run won't pay for them again.
    """
    subscribers = read_table(spark, data_dir, SUBSCRIBERS)
    outcomes_df = resolve_run_outcomes(
        subscribers, as_of, Campaign(validator), Warehouse(spark, output)
    )
    return budgeting.validation_policy_costs(outcomes_df)


def subscriber_breakdown(
    spark: SparkSession, data_dir: str, *, as_of: int = DRY_RUN_AS_OF
) -> DataFrame:
    """Count the subscribers by subscription state and address flags, with all subtotals."""
    return budgeting.subscriber_breakdown(
        read_table(spark, data_dir, SUBSCRIBERS), as_of
    )


def domain_deliverability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute address validity and delivery success rates per email domain."""
    subscribers, receipts = read_tables(spark, data_dir, SUBSCRIBERS, DELIVERY_RECEIPTS)
    return domains.domain_deliverability(subscribers, receipts)


def domain_typo_suggestions(
    spark: SparkSession, data_dir: str, *, max_distance: int = 2
) -> DataFrame:
    """Suggest corrections for mistyped email domains before paying to validate the addresses."""
    subscribers = read_table(spark, data_dir, SUBSCRIBERS)
    return domains.domain_typo_suggestions(subscribers, max_distance=max_distance)


def sample_unchecked_addresses(
    spark: SparkSession, data_dir: str, *, per_domain: int = 20, seed: int = 42
) -> DataFrame:
    """Sample unchecked addresses, stratified by domain and weighted to represent the full list."""
    subscribers = read_table(spark, data_dir, SUBSCRIBERS)
    return domains.sample_unchecked_addresses(subscribers, per_domain, seed)


def approx_reminder_reach(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Estimate distinct subscribers reached per run and over the trailing week."""
    receipts = read_table(spark, data_dir, DELIVERY_RECEIPTS)
    sketches = archive_reach(receipts, Warehouse(spark, output))
    return estimates.trailing_reach(sketches).withColumnRenamed(
        "reach_span", "reach_week"
    )
