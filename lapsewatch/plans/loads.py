"""Load import feeds into the operational tables.

A load first quarantines rejected rows, then publishes the table under its ``load_id``. Rerunning
with the same id skips tables that are already loaded. Reloading the same feed under a new id also
inserts nothing, because its keys already exist.
"""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators import inserts, signups
from lapsewatch.operators.integrity import conform_rows, is_well_formed
from lapsewatch.sources.tables import (
    ORDER_IMPORTS,
    ORDERS,
    PAYMENT_IMPORTS,
    PAYMENTS,
    SUBSCRIBER_IMPORTS,
    SUBSCRIBERS,
    Table,
)
from lapsewatch.sources.warehouse import Warehouse


def load_subscribers(
    subscribers: DataFrame,
    imports: DataFrame,
    warehouse: Warehouse,
    load_id: str | None = None,
    ignore_accents: bool = False,
) -> DataFrame:
    """Insert valid sign-ups with consecutive new ids, and return the updated table."""
    load = _TableLoad(
        imports, SUBSCRIBER_IMPORTS, SUBSCRIBERS, warehouse, load_id or _new_id()
    )
    find_rejects = partial(
        inserts.refused_signups, subscribers, imports, ignore_accents
    )
    return load.run(find_rejects, partial(_append_signups, subscribers))


def register_signups(
    subscribers: DataFrame, imports: DataFrame, warehouse: Warehouse, load_id: str
) -> DataFrame:
    """Insert sign-ups as if sequentially, with case- and accent-insensitive unique keys.

    Unlike in :func:`load_subscribers`, a rejected row does not reserve its keys. Returns each row's
    ``outcome`` and ``subscriber_id``, which is its new id or that of the conflicting subscriber.
    """

    def find_rejects() -> DataFrame:
        well_formed = imports.filter(is_well_formed(imports, SUBSCRIBERS))
        outcomes = signups.insert_in_arrival_order(
            subscribers, well_formed, ignore_accents=True
        )
        conflicts = outcomes.filter("outcome <> 'inserted'").toDF("row_no", "reason")
        invalid_rows = inserts.reject_invalid_values(imports, SUBSCRIBERS)
        return invalid_rows.unionByName(imports.join(conflicts, "row_no"))

    load = _TableLoad(imports, SUBSCRIBER_IMPORTS, SUBSCRIBERS, warehouse, load_id)
    updated = load.run(find_rejects, partial(_append_signups, subscribers))
    return signups.with_matching_subscriber_id(
        load.with_outcomes("inserted"), updated, ignore_accents=True
    )


def upsert_payments(
    payments: DataFrame,
    imports: DataFrame,
    warehouse: Warehouse,
    load_id: str | None = None,
) -> DataFrame:
    """Upsert the latest valid import row for each payment id, and return the merged table."""
    load = _TableLoad(
        imports, PAYMENT_IMPORTS, PAYMENTS, warehouse, load_id or _new_id()
    )
    return load.run(
        lambda: inserts.reject_invalid_values(imports, PAYMENTS),
        lambda _: inserts.upsert_rows(payments, imports, PAYMENTS),
    )


def load_orders_and_payments(
    accounts: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    order_imports: DataFrame,
    payment_imports: DataFrame,
    warehouse: Warehouse,
    load_id: str | None = None,
) -> DataFrame:
    """Insert orders, then payments, which may reference them; return each import row's ``outcome``."""
    load_id = load_id or _new_id()

    def insert_child_rows(
        load: _TableLoad, existing: DataFrame, parents: DataFrame, foreign_key: str
    ) -> DataFrame:
        return load.run(
            lambda: inserts.reject_invalid_child_rows(
                load.imports, load.target, existing, parents, foreign_key
            ),
            lambda accepted: existing.unionByName(conform_rows(accepted, load.target)),
        )

    order_load = _TableLoad(order_imports, ORDER_IMPORTS, ORDERS, warehouse, load_id)
    payment_load = _TableLoad(
        payment_imports, PAYMENT_IMPORTS, PAYMENTS, warehouse, load_id
    )
    all_orders = insert_child_rows(order_load, orders, accounts, "user_id")
    insert_child_rows(payment_load, payments, all_orders, "order_id")
    return order_load.outcomes().unionByName(payment_load.outcomes())


class _TableLoad:
    """An idempotent load of one import feed into one target table."""

    def __init__(
        self,
        imports: DataFrame,
        feed: Table,
        target: Table,
        warehouse: Warehouse,
        load_id: str,
    ) -> None:
        self.imports = imports
        self.feed = feed
        self.target = target
        self.load_id = load_id
        self._table = warehouse.table(target)
        self._quarantine = warehouse.quarantine(feed)

    def run(
        self,
        find_rejects: Callable[[], DataFrame],
        merge: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Quarantine the rows from ``find_rejects``, ``merge`` the rest and publish the result."""
        label = f"load-{self.load_id}"
        if self._table.has(label):
            return self._table.read()
        rejected = find_rejects().withColumn("load_id", F.lit(self.load_id))
        rejected = self._quarantine.write(rejected, load_id=self.load_id)
        accepted = self.imports.join(rejected, "row_no", "left_anti")
        return self._table.write(merge(accepted), label=label)

    def with_outcomes(self, accepted: str) -> DataFrame:
        """Return the import rows with an ``outcome``: the quarantine reason, or else ``accepted``."""
        reasons = self._quarantine.read(load_id=self.load_id).selectExpr(
            "row_no", "reason outcome"
        )
        return self.imports.join(reasons, "row_no", "left").fillna(
            {"outcome": accepted}
        )

    def outcomes(self) -> DataFrame:
        """Return the feed name, row number and outcome of each import row."""
        feed_name = F.lit(self.feed.name).alias("table_name")
        return self.with_outcomes("loaded").select(feed_name, "row_no", "outcome")


def _append_signups(subscribers: DataFrame, accepted: DataFrame) -> DataFrame:
    new_rows = conform_rows(accepted, SUBSCRIBERS, keep=["row_no"])
    return inserts.append_rows(subscribers, new_rows, order_by="row_no")


def _new_id() -> str:
    return uuid.uuid4().hex
