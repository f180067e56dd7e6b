"""Predicates for whether a subscription is active or due for a reminder.

Timestamps are epoch seconds, and a day is always 86,400 seconds. The expiry column is compared
without any transformation, so a constant ``as_of`` allows predicate pushdown to the file scan.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = 86_400
LEAD_DAYS = (1, 3)


def is_active(validts: Column, as_of: int | Column) -> Column:
    """Return whether the subscription expires strictly after ``as_of``."""
    return validts > as_of


def is_due(
    validts: Column, as_of: int | Column, lead_days: Sequence[int] = LEAD_DAYS
) -> Column:
    """Return whether an active subscription expires in d-1 to d days, for some lead time d."""
    windows = (
        _in_window(validts, as_of, lead) for lead in normalize_lead_days(lead_days)
    )
    return is_active(validts, as_of) & reduce(operator.or_, windows)


def matching_lead(
    validts: Column, as_of: int | Column, lead_days: Sequence[int] = LEAD_DAYS
) -> Column:
    """Return the smallest lead time whose window contains a due subscription's expiry."""
    leads = normalize_lead_days(lead_days)
    return F.coalesce(
        *(F.when(_in_window(validts, as_of, lead), lead) for lead in leads)
    )


def normalize_lead_days(lead_days: Sequence[int]) -> list[int]:
    """Deduplicate and sort lead times. Raise if there are none or any is less than one day."""
    if not lead_days or min(lead_days) < 1:
        raise ValueError(
            f"lead_days must be one or more positive day counts, not {lead_days!r}"
        )
    return sorted(set(lead_days))


def epoch_day(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to whole UTC days since the epoch."""
    return F.floor(epoch_seconds / DAY)


def utc_date(epoch_seconds: Column) -> Column:
    """Format epoch seconds as a yyyy-MM-dd UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(epoch_day(epoch_seconds).try_cast("int")).cast(
        "string"
    )


def _in_window(validts: Column, as_of: int | Column, lead: int) -> Column:
    as_of_ts = F.lit(as_of).cast("bigint")
    return validts.between(as_of_ts + (lead - 1) * DAY, as_of_ts + lead * DAY)
