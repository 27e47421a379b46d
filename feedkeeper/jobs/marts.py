"""Staging views, marts, incremental refreshes and data tests over a folder of tables.

Each public function takes ``(spark, root)``. Silver is derived from the
bronze feeds with the batch rules of ``plans.silver`` (every landing day a
batch, in date order) as a lazy DataFrame, so Catalyst plans the whole chain
from the feed scan to the mart. Marts that are stored go to a fresh folder
under the session's shared work folder.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper import storage, tables
from feedkeeper.functions.scalars import to_date
from feedkeeper.operators import checks, merge
from feedkeeper.parallel import run_all
from feedkeeper.plans import history
from feedkeeper.plans import marts as m
from feedkeeper.plans import silver as sv
from feedkeeper.plans.lake import Lake

FULL_AS_OF = datetime(2026, 5, 11, tzinfo=timezone.utc)
STATE_1_AS_OF = datetime(2026, 4, 20, tzinfo=timezone.utc)
STATE_2_AS_OF = datetime(2026, 4, 27, tzinfo=timezone.utc)
FRESHNESS_AS_OF = datetime(2026, 5, 11, 0, 30, tzinfo=timezone.utc)


def silver_of(spark: SparkSession, root: str, dataset: str, before=None, contract_key: str | None = None) -> DataFrame:
    """Silver of one dataset after the batches landed before ``before`` (all when None)."""
    contract = tables.contract(spark, root, contract_key or f"{dataset}:v1")
    feed = tables.read_feed(spark, root, dataset)
    if before is not None:
        feed = feed.filter(F.col("bronze_date") < F.lit(to_date(before)))
    return sv.silver_frame(feed, contract)


def new_lake(spark: SparkSession, root: str, label: str) -> Lake:
    """An empty lake in a new work folder, under every dataset's first contract."""
    registry = tables.contracts(spark, root)
    return Lake(spark, storage.new_run_dir(spark, label), {d: registry[f"{d}:v1"] for d in tables.DATASETS})


def loaded_lake(spark: SparkSession, root: str) -> Lake:
    """A lake whose silver holds every landing day of the five feeds, written in one go; it has no quarantine."""
    lake = new_lake(spark, root, "lake")

    def load(dataset: str) -> None:
        contract = lake.contracts[dataset]
        silver = sv.silver_frame(tables.read_feed(spark, root, dataset), contract)
        merge.write_partitioned(silver, lake.silver_path(dataset), list(contract.partition_by))

    run_all([lambda d=d: load(d) for d in tables.DATASETS])
    return lake


def staged(spark: SparkSession, root: str, dataset: str, before=None) -> DataFrame:
    return m.STAGING[dataset](silver_of(spark, root, dataset, before))


def store(spark: SparkSession, frame: DataFrame, label: str, partition_col: str | None = None) -> DataFrame:
    """Write a mart to a fresh folder and return it as stored."""
    path = storage.new_run_dir(spark, label)
    m.write_mart(frame, path, partition_col)
    return m.read_mart(spark, path, frame.schema)


# Staging views


def stg_orders(spark: SparkSession, root: str) -> DataFrame:
    """Silver orders renamed for analysis, with net amount and order date."""
    return staged(spark, root, "orders")


def stg_payments(spark: SparkSession, root: str) -> DataFrame:
    """Silver payments with the event time as ``payment_timestamp``."""
    return staged(spark, root, "payments")


def stg_inventory_movements(spark: SparkSession, root: str) -> DataFrame:
    """Silver stock movements with ``movement_timestamp`` and ``movement_date``."""
    return staged(spark, root, "inventory_movements")


def stg_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Silver shipments with the event time as ``shipment_created_at``."""
    return staged(spark, root, "shipments")


def stg_returns(spark: SparkSession, root: str) -> DataFrame:
    """Silver returns with the event time as ``return_timestamp``."""
    return staged(spark, root, "returns")


# Building blocks of the fulfillment mart


def captured_payments(spark: SparkSession, root: str) -> DataFrame:
    """Captured payment total per order."""
    return m.captured_payments(staged(spark, root, "payments"))


def order_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Refund total per order over received or refunded returns."""
    return m.order_refunds(staged(spark, root, "returns"))


def latest_shipment(spark: SparkSession, root: str) -> DataFrame:
    """The most recently processed shipment row of each order."""
    return m.latest_shipment(staged(spark, root, "shipments"))


def changed_orders(spark: SparkSession, root: str, as_of=STATE_2_AS_OF) -> DataFrame:
    """Order ids touched by any order feed in the three days before ``as_of``."""
    return m.changed_orders(*_order_feeds(spark, root), as_of=as_of)


def cross_domain_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every order id of the order, payment, shipment and return feeds, to find orphans and amounts that don't agree."""
    return m.order_accounts(*_order_feeds(spark, root))


def order_state_history(spark: SparkSession, root: str) -> DataFrame:
    """Every order's states as intervals of time."""
    return history.order_states(staged(spark, root, "orders"))


def stock_balance(spark: SparkSession, root: str) -> DataFrame:
    """The running stock of every location and SKU, with each day's lowest point."""
    return history.stock_balance(staged(spark, root, "inventory_movements"))


def latest_per_business_key(spark: SparkSession, root: str) -> DataFrame:
    """One current staging row per order: its latest event."""
    return m.latest_per_business_key(staged(spark, root, "orders"))


def _order_feeds(spark: SparkSession, root: str, before=None) -> list[DataFrame]:
    return [staged(spark, root, d, before) for d in ("orders", "payments", "shipments", "returns")]


# Marts, full builds


def daily_sales(spark: SparkSession, root: str, as_of=FULL_AS_OF, before=None) -> DataFrame:
    return m.fct_daily_sales(staged(spark, root, "orders", before), as_of)


def inventory_position(spark: SparkSession, root: str, as_of=FULL_AS_OF, before=None) -> DataFrame:
    return m.fct_inventory_position(staged(spark, root, "inventory_movements", before), as_of)


def order_fulfillment(spark: SparkSession, root: str, as_of=FULL_AS_OF, before=None, with_date=False) -> DataFrame:
    return m.fct_order_fulfillment(*_order_feeds(spark, root, before), as_of=as_of, with_date=with_date)


def fct_daily_sales(spark: SparkSession, root: str, as_of=FULL_AS_OF) -> DataFrame:
    """Daily sales per store and currency, stored keyed by its grain."""
    return store(spark, daily_sales(spark, root, as_of), "fct_daily_sales", m.SALES_PARTITION)


def fct_inventory_position(spark: SparkSession, root: str, as_of=FULL_AS_OF) -> DataFrame:
    """Daily net stock change and movement count per location and SKU, stored."""
    return store(spark, inventory_position(spark, root, as_of), "fct_inventory_position", m.INVENTORY_PARTITION)


def fct_order_fulfillment(spark: SparkSession, root: str, as_of=FULL_AS_OF) -> DataFrame:
    """Per order event: payments captured, refunds, latest shipment, minutes to delivery.

    Stored partitioned by each row's order date, so incremental refreshes
    rewrite only the dates their changed orders occupy.
    """
    path = storage.new_run_dir(spark, "fct_order_fulfillment")
    m.write_mart(order_fulfillment(spark, root, as_of, with_date=True), path, m.FULFILLMENT_PARTITION)
    return m.read_mart(spark, path, m.SCHEMAS["fct_order_fulfillment"])


# Incremental refreshes: state 1 is a full build, state 2 refreshes it.


def _refresh_keyed(spark, label, full_1: DataFrame, slice_2: DataFrame, keys, partition_col) -> DataFrame:
    path = storage.new_run_dir(spark, label)
    m.write_mart(full_1, path, partition_col)
    return m.refresh_mart(spark, path, slice_2, keys, partition_col=partition_col)


def fct_daily_sales_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales refreshed over a three-day event-date lookback."""
    state_1 = daily_sales(spark, root, STATE_1_AS_OF, before=STATE_1_AS_OF)
    orders_2 = staged(spark, root, "orders", before=STATE_2_AS_OF)
    slice_2 = m.fct_daily_sales(orders_2.filter(m.on_or_after_date("order_date", STATE_2_AS_OF)), STATE_2_AS_OF)
    return _refresh_keyed(spark, "fct_daily_sales", state_1, slice_2, m.DAILY_SALES_KEY, m.SALES_PARTITION)


def fct_inventory_position_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Inventory mart refreshed over a three-day movement-date lookback."""
    state_1 = inventory_position(spark, root, STATE_1_AS_OF, before=STATE_1_AS_OF)
    moves_2 = staged(spark, root, "inventory_movements", before=STATE_2_AS_OF)
    slice_2 = m.fct_inventory_position(
        moves_2.filter(m.on_or_after_date("movement_date", STATE_2_AS_OF)), STATE_2_AS_OF
    )
    return _refresh_keyed(spark, "fct_inventory_position", state_1, slice_2, m.INVENTORY_KEY, m.INVENTORY_PARTITION)


def fct_order_fulfillment_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Fulfillment refreshed for every order touched in the last three processing days."""
    path = storage.new_run_dir(spark, "fct_order_fulfillment")
    orders, *others = _order_feeds(spark, root, STATE_2_AS_OF)
    state_1 = order_fulfillment(spark, root, STATE_1_AS_OF, before=STATE_1_AS_OF, with_date=True)
    # The refresh reads the orders' silver twice, so it starts from a stored copy.
    _, orders = run_all([lambda: m.write_mart(state_1, path, m.FULFILLMENT_PARTITION), lambda: store(spark, orders, "staged")])
    changed, slice_2 = m.fulfillment_slice(spark, orders, *others, as_of=STATE_2_AS_OF, with_date=True)
    return m.refresh_by_changed_keys(spark, path, slice_2, changed, "order_id", m.FULFILLMENT_PARTITION)


def approx_daily_order_count(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct revenue orders per day and store (HyperLogLog++, bounded memory)."""
    orders = m.revenue_orders(staged(spark, root, "orders"))
    return orders.groupBy("order_date", "store_id").agg(
        F.approx_count_distinct("order_id", rsd).cast("double").alias("approx_order_count")
    )


# Data tests


def _stored_feeds(spark: SparkSession, root: str, *datasets: str) -> list[DataFrame]:
    """Staging views over stored silver, for tests that read it several times."""
    silver = run_all([lambda d=d: store(spark, silver_of(spark, root, d), f"silver-{d}") for d in datasets])
    return [m.STAGING[d](frame) for d, frame in zip(datasets, silver)]


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Null counts of the six columns the marts promise are never null."""
    (orders,) = _stored_feeds(spark, root, "orders")
    others = [staged(spark, root, d) for d in m.ORDER_FEEDS[1:]]
    targets = [
        ("stg_orders", orders, ["order_id", "customer_email_hash", "net_amount"]),
        ("fct_daily_sales", m.fct_daily_sales(orders, FULL_AS_OF), ["net_sales"]),
        ("fct_order_fulfillment", m.fct_order_fulfillment(orders, *others, as_of=FULL_AS_OF), ["order_id"]),
        ("fct_inventory_position", inventory_position(spark, root), ["net_quantity_change"]),
    ]
    return checks.not_null(targets)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Order ids that repeat in the orders staging view and in the fulfillment mart."""
    (orders,) = _stored_feeds(spark, root, "orders")
    others = [staged(spark, root, d) for d in m.ORDER_FEEDS[1:]]
    fulfillment = m.fct_order_fulfillment(orders, *others, as_of=FULL_AS_OF)
    return checks.unique([("stg_orders", orders), ("fct_order_fulfillment", fulfillment)], "order_id")


def check_grain(spark: SparkSession, root: str) -> DataFrame:
    """Mart keys that occur more than once after the incremental refresh."""
    return checks.grain(
        [
            ("fct_daily_sales", fct_daily_sales_incremental(spark, root), m.DAILY_SALES_KEY),
            ("fct_inventory_position", fct_inventory_position_incremental(spark, root), m.INVENTORY_KEY),
        ]
    )


def source_freshness(spark: SparkSession, root: str, as_of=FRESHNESS_AS_OF) -> DataFrame:
    """Age of the newest processed row of each stored silver table, with warn and error levels."""
    lake = loaded_lake(spark, root)
    return checks.freshness([(d, lake.silver(d)) for d in tables.DATASETS], as_of)


__all__ = [
    "approx_daily_order_count",
    "captured_payments",
    "changed_orders",
    "check_grain",
    "check_not_null",
    "check_unique",
    "fct_daily_sales",
    "fct_daily_sales_incremental",
    "fct_inventory_position",
    "fct_inventory_position_incremental",
    "fct_order_fulfillment",
    "fct_order_fulfillment_incremental",
    "latest_per_business_key",
    "latest_shipment",
    "order_refunds",
    "source_freshness",
    "stg_inventory_movements",
    "stg_orders",
    "stg_payments",
    "stg_returns",
    "stg_shipments",
]
