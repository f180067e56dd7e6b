"""Audience size and email validation cost estimates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.expiry import DAY, LEAD_DAYS, is_active, is_due
from lapsewatch.operators.outcomes import UNIT_COST, cumulative_spend

# Policy name -> SQL predicate for the unchecked subscribers it emails without paid validation.
_POLICY_TRUST_CONDITIONS = {
    "check_all": "false",
    "trust_confirmed": "confirmed",
    "never_check": "true",
}


def reminder_forecast(
    subscribers: DataFrame,
    as_of: int,
    days: int = 30,
    lead_days: Sequence[int] = LEAD_DAYS,
    unit_cost: int = UNIT_COST,
) -> DataFrame:
    """Forecast audience size and validation budget for ``days`` daily runs starting at ``as_of``.

    Assumes no renewals. Unchecked subscribers count towards ``checks`` only when first due.
    """
    validts = F.col("validts")
    last_run_ts = as_of + (days - 1) * DAY
    # Expiries strictly between two consecutive run timestamps are due in the same runs, so
    # pre-aggregate subscribers into a few cohorts per day before exploding by run.
    seconds_since_run = F.pmod(validts - as_of, F.lit(DAY))
    cohorts = (
        subscribers.filter(
            validts.between(as_of + 1, last_run_ts + max(lead_days) * DAY)
        )
        .withColumn("validts", validts - F.greatest(seconds_since_run - 1, F.lit(0)))
        .groupBy("validts", "checked", "valid")
        .agg(F.count("*").alias("size"))
    )
    run_timestamps = F.expr(f"sequence({as_of}L, {last_run_ts}L, {DAY}L)")
    due_runs = F.filter(
        run_timestamps, lambda run_ts: is_due(validts, run_ts, lead_days)
    )
    run_counts = (
        cohorts.select("*", F.posexplode(due_runs).alias("earlier_runs", "as_of"))
        .groupBy("as_of")
        .agg(
            F.expr("sum(size) AS due"),
            F.expr("sum(size) FILTER (WHERE checked AND valid) AS known_valid"),
            F.expr("sum(size) FILTER (WHERE NOT checked) AS unchecked"),
            F.expr(
                "sum(size) FILTER (WHERE NOT checked AND earlier_runs = 0) AS checks"
            ),
        )
    )
    runs = subscribers.sparkSession.range(as_of, last_run_ts + 1, DAY, 1).toDF("as_of")
    forecast = runs.join(run_counts, "as_of", "left").fillna(0)
    budget = cumulative_spend(forecast.withColumn("spent", F.col("checks") * unit_cost))
    return budget.withColumnRenamed("spent_total", "budget").drop("spent")


def validation_policy_costs(
    outcomes: DataFrame, unit_cost: int = UNIT_COST
) -> DataFrame:
    """Simulate each policy's cost and send counts from the outcomes of a 'check_all' run.

    ``bad_sends`` counts messages to unchecked addresses that the validator rejects.
    """

    def build_metrics_expr(policy: str, trust_condition: str) -> str:
        skips_validation = f"(NOT checked AND {trust_condition})"
        return f"""named_struct(
            'policy', '{policy}',
            'spent', {unit_cost} * count_if(charged AND NOT {skips_validation}),
            'sent', count_if(sendable OR {skips_validation}),
            'bad_sends', count_if({skips_validation} AND charged AND NOT sendable))"""

    policies = F.array(
        *(
            F.expr(build_metrics_expr(*policy))
            for policy in _POLICY_TRUST_CONDITIONS.items()
        )
    )
    return outcomes.agg(policies.alias("policies")).select(F.inline("policies"))


def subscriber_breakdown(
    subscribers: DataFrame, as_of: int, lead_days: Sequence[int] = LEAD_DAYS
) -> DataFrame:
    """Count subscribers by state and the three email flags, labelling subtotals 'ALL'."""
    validts = F.col("validts")
    state = (
        F.when(validts.isNull() | (validts <= 0), "none")
        .when(~is_active(validts, as_of), "expired")
        .when(is_due(validts, as_of, lead_days), "due")
        .otherwise("active")
    )
    dimensions = ["state", "confirmed", "checked", "valid"]
    # The cube expands each input row 16 times, so pre-aggregate to at most 32 groups first.
    base_counts = subscribers.withColumn("state", state).groupBy(*dimensions).count()
    cube = base_counts.cube(*dimensions).agg(F.sum("count").alias("subscribers"))
    label_exprs = (
        f"coalesce(CAST({name} AS STRING), 'ALL') AS {name}" for name in dimensions
    )
    return cube.selectExpr(*label_exprs, "subscribers")
