"""Predicates for payment and delivery receipt statuses."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def payment_succeeded(status_col: str = "status") -> Column:
    """Match 'success' case-insensitively. Any other status, including pending, counts as failed."""
    status = F.col(status_col)
    return (status == "success") | status.rlike(r"(?i)\Asuccess\z")


def was_sent(status_col: str = "status") -> Column:
    """Return whether the status is exactly 'sent'. A null status counts as an unsent attempt."""
    return F.col(status_col).eqNullSafe("sent")
