"""Schemas and constraints for every table that the jobs read.

Constraints are not enforced by storage; :mod:`lapsewatch.operators.integrity` validates them.
"""

from dataclasses import dataclass

MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(20,2)"
PAYMENT_STATUSES = ("success", "failed", "pending")


@dataclass(frozen=True)
class Field:
    """A column definition.

    A ``generated`` column is populated on insert. ``allowed`` values are case-insensitive.
    """

    name: str
    type: str
    nullable: bool = False
    default: bool | None = None
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    unique: bool = False
    generated: bool = False


class Table:
    """A table definition: its name and ordered fields."""

    def __init__(self, name: str, *fields: Field) -> None:
        self.name = name
        self.fields = fields
        self.columns = [field.name for field in fields]
        self.unique_columns = [field.name for field in fields if field.unique]
        self.schema = ", ".join(f"{field.name} {field.type}" for field in fields)

    def __repr__(self) -> str:
        return f"Table({self.name!r})"


SUBSCRIBERS = Table(
    "subscribers",
    Field("id", "bigint", unique=True, generated=True),
    Field("username", "string", max_length=32, unique=True),
    Field("validts", "bigint", nullable=True),
    Field("confirmed", "boolean", default=False),
    Field("checked", "boolean", default=False),
    Field("valid", "boolean", default=False),
    Field("email", "string", max_length=320, unique=True),
)
ACCOUNTS = Table(
    "accounts",
    Field("id", "bigint", unique=True),
    Field("username", "string", max_length=255),
)
ORDERS = Table(
    "account_orders",
    Field("id", "bigint", unique=True),
    Field("user_id", "bigint"),
    Field("amount", MONEY),
    Field("payed", "boolean", default=False),
)
PAYMENTS = Table(
    "payments",
    Field("id", "bigint", unique=True),
    Field("order_id", "bigint"),
    Field("amount", MONEY),
    Field("pay_system", "string", max_length=50),
    Field("status", "string", allowed=PAYMENT_STATUSES),
)
OPERATIONAL_TABLES = (SUBSCRIBERS, ACCOUNTS, ORDERS, PAYMENTS)

SUBSCRIBER_IMPORTS = Table(
    "subscriber_imports",
    Field("row_no", "bigint", unique=True),
    Field("username", "string", nullable=True),
    Field("email", "string", nullable=True),
    Field("validts", "string", nullable=True),
    Field("confirmed", "string", nullable=True),
)
ORDER_IMPORTS = Table(
    "order_imports",
    Field("row_no", "bigint", unique=True),
    Field("id", "bigint", nullable=True),
    Field("user_id", "bigint", nullable=True),
    Field("amount", "string", nullable=True),
    Field("payed", "string", nullable=True),
)
PAYMENT_IMPORTS = Table(
    "payment_imports",
    Field("row_no", "bigint", unique=True),
    Field("id", "bigint", nullable=True),
    Field("order_id", "bigint", nullable=True),
    Field("amount", "string", nullable=True),
    Field("pay_system", "string", nullable=True),
    Field("status", "string", nullable=True),
)
DELETE_REQUESTS = Table(
    "delete_requests",
    Field("request_no", "bigint", unique=True),
    Field("account_id", "bigint", nullable=True),
    Field("order_id", "bigint", nullable=True),
)

# The four event feeds have at-least-once delivery: rows sharing a sequence number are duplicates.
JOB_QUEUE = Table(
    "job_queue",
    Field("job_no", "bigint"),
    Field("as_of", "bigint"),
    Field("enqueued_at", "timestamp"),
    Field("payload", "string", nullable=True),
)
WORKER_LOGS = Table(
    "worker_logs",
    Field("log_file", "string"),
    Field("line_no", "bigint"),
    Field("log_line", "string"),
)
EMAIL_VERDICTS = Table(
    "email_verdicts",
    Field("verdict_no", "bigint"),
    Field("subscriber_id", "bigint"),
    Field("verdict", "boolean", nullable=True),
    Field("answered_at", "timestamp"),
)
DELIVERY_RECEIPTS = Table(
    "delivery_receipts",
    Field("receipt_no", "bigint"),
    Field("as_of", "bigint"),
    Field("subscriber_id", "bigint"),
    Field("status", "string", nullable=True),
    Field("attempted_at", "timestamp"),
)
