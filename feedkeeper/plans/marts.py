"""Staging views over silver and the three incrementally refreshed marts.

Staging renames and derives columns; it never collapses rows, so silver's
one-row-per-event grain carries into the marts. Each mart is a plain
aggregation; aggregation runs before any join, so joins never fan out, and
partial (map-side) aggregation absorbs hot stores and SKUs before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkeeper import storage
from feedkeeper.functions.scalars import instant, minute_boundaries, to_utc_datetime, utc_date
from feedkeeper.operators import merge

REVENUE_STATUSES = ("PAID", "FULFILLED", "RETURNED")
REFUND_STATUSES = ("RECEIVED", "REFUNDED")
LOOKBACK_DAYS = 3

DAILY_SALES_KEY = ["order_date", "store_id", "currency"]
INVENTORY_KEY = ["movement_date", "location_id", "sku"]


# Staging views


def stg_orders(silver: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """``more`` names columns of newer contract versions to take along."""
    return silver.select(
        "order_id",
        "customer_id",
        F.col("customer_email").alias("customer_email_hash"),
        "store_id",
        "order_status",
        "currency",
        "gross_amount",
        "discount_amount",
        (F.col("gross_amount") - F.col("discount_amount")).alias("net_amount"),
        F.col("event_time").alias("order_timestamp"),
        utc_date(F.col("event_time")).alias("order_date"),
        "ingested_at",
        "processed_at",
        *more,
    )


def stg_payments(silver: DataFrame) -> DataFrame:
    return silver.select(
        "payment_id",
        "order_id",
        "payment_status",
        "payment_method",
        "currency",
        "amount",
        F.col("event_time").alias("payment_timestamp"),
        "processed_at",
    )


def stg_inventory_movements(silver: DataFrame) -> DataFrame:
    return silver.select(
        "movement_id",
        "sku",
        "location_id",
        "movement_type",
        "quantity_delta",
        F.col("event_time").alias("movement_timestamp"),
        utc_date(F.col("event_time")).alias("movement_date"),
        "processed_at",
    )


def stg_shipments(silver: DataFrame) -> DataFrame:
    return silver.select(
        "shipment_id",
        "order_id",
        "carrier",
        "shipment_status",
        "promised_date",
        "delivered_at",
        F.col("event_time").alias("shipment_created_at"),
        "processed_at",
    )


def stg_returns(silver: DataFrame) -> DataFrame:
    return silver.select(
        "return_id",
        "order_id",
        "sku",
        "return_status",
        "reason_code",
        "quantity",
        "refund_amount",
        F.col("event_time").alias("return_timestamp"),
        "processed_at",
    )


# The feeds that the fulfillment mart reads, in its order.
ORDER_FEEDS = ("orders", "payments", "shipments", "returns")

STAGING = {
    "orders": stg_orders,
    "payments": stg_payments,
    "inventory_movements": stg_inventory_movements,
    "shipments": stg_shipments,
    "returns": stg_returns,
}


# Filters


def revenue_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("order_status").isin(*REVENUE_STATUSES))


def on_or_after_date(col: str, as_of, days: int = LOOKBACK_DAYS) -> Column:
    """Event-date lookback: the cut-off day and every later date."""
    cutoff = (to_utc_datetime(as_of) - timedelta(days=days)).date()
    return F.col(col) >= F.lit(cutoff)


def processed_since(as_of, days: int = LOOKBACK_DAYS) -> Column:
    """Processing-time lookback: rows processed in the last ``days`` days."""
    return F.col("processed_at") >= instant(to_utc_datetime(as_of) - timedelta(days=days))


# Marts


def fct_daily_sales(orders: DataFrame, as_of) -> DataFrame:
    return (
        revenue_orders(orders)
        .groupBy(*DAILY_SALES_KEY)
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.sum("gross_amount").alias("gross_sales"),
            F.sum("discount_amount").alias("discount_amount"),
            F.sum("net_amount").alias("net_sales"),
        )
        .withColumn("refreshed_at", instant(as_of))
    )


def fct_inventory_position(movements: DataFrame, as_of) -> DataFrame:
    return (
        movements.groupBy(*INVENTORY_KEY)
        .agg(
            F.sum(F.col("quantity_delta").cast("bigint")).alias("net_quantity_change"),
            F.count(F.lit(1)).alias("movement_count"),
        )
        .withColumn("refreshed_at", instant(as_of))
    )


def captured() -> Column:
    """What a staged payment captures."""
    return F.when(F.col("payment_status") == "CAPTURED", F.col("amount")).otherwise(F.lit(0))


def refunded() -> Column:
    """What a staged return refunds."""
    qualifies = F.col("return_status").isin(*REFUND_STATUSES) & F.col("refund_amount").isNotNull()
    return F.when(qualifies, F.col("refund_amount")).otherwise(F.lit(0))


def captured_payments(payments: DataFrame) -> DataFrame:
    return payments.groupBy("order_id").agg(F.sum(captured()).cast("decimal(28,2)").alias("captured_amount"))


def order_refunds(returns: DataFrame) -> DataFrame:
    return returns.groupBy("order_id").agg(F.sum(refunded()).cast("decimal(28,2)").alias("refund_amount"))


def order_accounts(orders: DataFrame, payments: DataFrame, shipments: DataFrame, returns: DataFrame) -> DataFrame:
    """Every order id that any staged feed names: which ones do, and whether captured payments match the order's amount.

    All feeds meet in one grouping, so each is shuffled once. Status and amount are those of
    the order's latest event, as in ``latest_per_business_key``.
    """
    first = ["order_timestamp", "ingested_at"]
    latest = F.struct(*first, *[c for c in orders.columns if c not in (*first, "order_id")])
    feeds = {
        "orders": orders.select("order_id", latest.alias("latest")),
        "payments": payments.select("order_id", captured().alias("captured")),
        "shipments": shipments.select("order_id"),
        "returns": returns.select("order_id", refunded().alias("refunded")),
    }
    named = [frame.withColumn("feed", F.lit(name)) for name, frame in feeds.items()]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)
    nothing = F.lit(0).cast("decimal(28,2)")
    accounts = rows.groupBy("order_id").agg(
        *[F.bool_or(F.col("feed") == name).alias(f"in_{name}") for name in feeds],
        F.max("latest").alias("latest"),
        F.coalesce(F.sum("captured").cast("decimal(28,2)"), nothing).alias("captured_amount"),
        F.coalesce(F.sum("refunded").cast("decimal(28,2)"), nothing).alias("refund_amount"),
    )
    return accounts.select(
        "order_id",
        *[f"in_{name}" for name in feeds],
        "latest.order_status",
        "latest.net_amount",
        "captured_amount",
        "refund_amount",
        (F.col("captured_amount") - F.col("latest.net_amount")).alias("capture_difference"),
    )


# What makes one shipment of an order later than another.
SHIPMENT_ORDER = ["processed_at", "shipment_created_at", "shipment_id", "carrier", "shipment_status", "promised_date", "delivered_at"]


def latest_shipment(shipments: DataFrame) -> DataFrame:
    return merge.latest_per_key(shipments, ["order_id"], merge.desc_nulls_last(SHIPMENT_ORDER)).select(
        "order_id",
        "shipment_id",
        "carrier",
        "shipment_status",
        "promised_date",
        "delivered_at",
        "shipment_created_at",
        "processed_at",
    )


FULFILLMENT_PARTITION = "order_date"


def order_totals(payments: DataFrame, shipments: DataFrame, returns: DataFrame) -> DataFrame:
    """Per order id: captured and refunded amounts and the latest shipment.

    The feeds meet in one grouping, which each reaches partly summed, so a hot order id costs no more than others.
    """
    parts = [
        payments.select("order_id", captured().alias("captured")),
        # Nulls are least in a struct's order, so the greatest struct is the first row of ``latest_shipment``.
        shipments.select("order_id", F.struct(*SHIPMENT_ORDER).alias("shipment")),
        returns.select("order_id", refunded().alias("refunded")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return (
        rows.filter("order_id is not null")
        .groupBy("order_id")
        .agg(
            F.sum("captured").cast("decimal(28,2)").alias("captured_amount"),
            F.sum("refunded").cast("decimal(28,2)").alias("refund_amount"),
            F.max("shipment").alias("shipment"),
        )
    )


def _fulfillment_rows(orders: DataFrame, totals: DataFrame, as_of, with_date: bool, more: tuple[str, ...]) -> DataFrame:
    nothing = F.lit(0).cast("decimal(28,2)")
    wanted = ["order_id", "store_id", "order_status", "net_amount", "order_timestamp", "order_date", *more]
    return orders.select(*wanted).join(totals, "order_id", "left").select(
        "order_id",
        "store_id",
        "order_status",
        "net_amount",
        F.coalesce("captured_amount", nothing).alias("captured_amount"),
        F.coalesce("refund_amount", nothing).alias("refund_amount"),
        "shipment.carrier",
        "shipment.shipment_status",
        "shipment.promised_date",
        "shipment.delivered_at",
        minute_boundaries(F.col("order_timestamp"), F.col("shipment.delivered_at")).alias("fulfillment_minutes"),
        instant(as_of).alias("refreshed_at"),
        *more,
        *(["order_date"] if with_date else []),
    )


def fct_order_fulfillment(
    orders: DataFrame,
    payments: DataFrame,
    shipments: DataFrame,
    returns: DataFrame,
    as_of,
    with_date: bool = False,
    more: tuple[str, ...] = (),
) -> DataFrame:
    """One row per staged order event with its payments, refunds and latest shipment.

    ``more`` names further columns of the staged orders. ``with_date`` keeps the event's
    ``order_date`` as a last column, the partition column of the stored mart.
    """
    return _fulfillment_rows(orders, order_totals(payments, shipments, returns), as_of, with_date, more)


def changed_orders(
    orders: DataFrame, payments: DataFrame, shipments: DataFrame, returns: DataFrame, as_of, days: int = LOOKBACK_DAYS
) -> DataFrame:
    since = processed_since(as_of, days)
    touched = [frame.filter(since).select("order_id") for frame in (orders, payments, shipments, returns)]
    union = touched[0]
    for t in touched[1:]:
        union = union.unionByName(t)
    return union.filter(F.col("order_id").isNotNull()).distinct()


def of_orders(ids: DataFrame, orders: DataFrame, *others: DataFrame) -> list[DataFrame]:
    """What ``fct_order_fulfillment`` needs of the staged feeds for the orders in ``ids``.

    Only the orders are matched exactly. They alone decide which rows the mart gets, so a few rows of further
    orders in the other feeds do no harm, and these feeds are not shuffled for a match.
    """
    return [merge.with_keys(orders, ids, ["order_id"]), *(merge.near_keys(feed, ids, ["order_id"]) for feed in others)]


def fulfillment_slice(
    spark: SparkSession,
    orders: DataFrame,
    payments: DataFrame,
    shipments: DataFrame,
    returns: DataFrame,
    as_of,
    days: int = LOOKBACK_DAYS,
    with_date: bool = False,
    more: tuple[str, ...] = (),
) -> tuple[DataFrame, DataFrame]:
    """Changed orders and their fulfillment rows recomputed from full history.

    The ids of the changed orders are stored first. Only rows of these orders leave the scans of the feeds, so
    the work follows the change and not the history.
    """
    ids = changed_orders(orders, payments, shipments, returns, as_of, days)
    path = storage.new_run_dir(spark, "changed-orders")
    ids.write.parquet(path)
    changed = spark.read.schema(ids.schema).parquet(path)
    feeds = of_orders(changed, orders, payments, shipments, returns)
    return changed, fct_order_fulfillment(*feeds, as_of=as_of, with_date=with_date, more=more)


def latest_per_business_key(orders: DataFrame) -> DataFrame:
    first = ["order_timestamp", "ingested_at"]
    rest = [c for c in orders.columns if c not in first and c != "order_id"]
    return merge.latest_per_key(orders, ["order_id"], merge.desc_nulls_last(first + rest)).select(*orders.columns)


# Stored marts and their incremental refresh

SALES_PARTITION = "order_date"
INVENTORY_PARTITION = "movement_date"

# Columns that readers of each stored mart see.
SCHEMAS = {
    "fct_daily_sales": (
        "order_date date, store_id string, currency string, order_count bigint, gross_sales decimal(28,2), "
        "discount_amount decimal(28,2), net_sales decimal(29,2), refreshed_at timestamp"
    ),
    "fct_inventory_position": (
        "movement_date date, location_id string, sku string, net_quantity_change bigint, movement_count bigint, "
        "refreshed_at timestamp"
    ),
    "fct_order_fulfillment": (
        "order_id string, store_id string, order_status string, net_amount decimal(19,2), "
        "captured_amount decimal(28,2), refund_amount decimal(28,2), carrier string, shipment_status string, "
        "promised_date date, delivered_at timestamp, fulfillment_minutes bigint, refreshed_at timestamp"
    ),
}


def write_mart(frame: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Store a mart; date-keyed marts are partitioned by their date."""
    if partition_col:
        merge.write_partitioned(frame, path, [partition_col])
    else:
        frame.write.mode("overwrite").parquet(path)


def read_mart(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The given columns of a stored mart, which may be empty; a column it lacks is null."""
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def _existing(spark: SparkSession, path: str, model: T.StructType) -> DataFrame:
    """All columns of a stored mart, then those that only the ``model`` has.

    Files from before a column was added lack it, so the footers of all files
    are merged.
    """
    stored = spark.read.option("mergeSchema", "true").parquet(path).schema
    fields = [model[f.name] if f.name in model.names else f for f in stored.fields]
    fields += [f for f in model.fields if f.name not in stored.names]
    return spark.read.schema(T.StructType(fields)).parquet(path)


def _rows_by_date(frame: DataFrame, partition_col: str) -> dict:
    return {r[0]: r[1] for r in frame.groupBy(partition_col).count().collect()}


def _refresh_dates(
    spark: SparkSession,
    path: str,
    slice_: DataFrame,
    deleting: DataFrame,
    keys: list[str],
    partition_col: str,
    before_change: Callable[[DataFrame, list], None] | None,
) -> None:
    """Delete the rows keyed in ``deleting``, insert the slice, and rewrite only the dates either touches.

    ``slice_`` and ``deleting`` are read more than once, so callers keep them meanwhile.
    """
    existing = _existing(spark, path, slice_.schema)
    inserted = _rows_by_date(slice_, partition_col)
    if partition_col in keys:
        # The keys themselves tell the dates, so no other date is scanned.
        reached = set(inserted) | set(_rows_by_date(deleting, partition_col))
        existing = existing.filter(merge.isin_with_null(F.col(partition_col), list(reached)))
    deleted = _rows_by_date(merge.with_keys(existing, deleting, keys), partition_col)
    dates = sorted(set(deleted) | set(inserted), key=lambda v: (v is None, v))
    if not dates:
        return
    touched = existing.filter(merge.isin_with_null(F.col(partition_col), dates))
    if before_change is not None:
        before_change(touched, dates)
    before = _rows_by_date(touched, partition_col)
    result = merge.without_keys(touched, deleting, keys).unionByName(slice_, allowMissingColumns=True)
    merge.replace_partitions(result, path, partition_col)
    emptied = [d for d, n in deleted.items() if d not in inserted and before[d] == n]
    merge.empty_partitions(spark, path, partition_col, emptied, existing.schema)


def refresh_by_changed_keys(
    spark: SparkSession,
    mart_path: str,
    slice_: DataFrame,
    changed: DataFrame,
    key: str,
    partition_col: str,
    before_change: Callable[[DataFrame, list], None] | None = None,
) -> DataFrame:
    """Replace every mart row of the changed keys with the slice, rewriting only touched dates.

    Returns the mart without its partition column, which serves storage only.
    """
    return refresh_mart(spark, mart_path, slice_, [key], changed, partition_col, before_change).drop(partition_col)


def refresh_mart(
    spark: SparkSession,
    mart_path: str,
    slice_: DataFrame,
    keys: list[str],
    delete_keys: DataFrame | None = None,
    partition_col: str | None = None,
    before_change: Callable[[DataFrame, list], None] | None = None,
) -> DataFrame:
    """Delete the mart rows keyed in the slice (or in ``delete_keys``), insert the slice.

    A partitioned mart is refreshed date by date: only the dates that lose or gain
    rows are read and replaced, so the cost follows the change, not the mart's
    history. Otherwise the whole mart is rewritten from a staged copy. New slice
    columns are appended, null for older rows; columns the slice no longer has stay.
    ``before_change`` gets the old rows and the dates just before a partitioned mart replaces them.
    Returns the slice's columns of the mart.
    """
    if not storage.has_data_files(spark, mart_path):
        write_mart(slice_, mart_path, partition_col)
    elif partition_col:
        kept, kept_path = storage.staged(slice_, "mart-slice")
        deleting, deleting_path = (kept, None) if delete_keys is None else storage.staged(delete_keys, "mart-keys")
        _refresh_dates(spark, mart_path, kept, deleting, keys, partition_col, before_change)
        for path in filter(None, (kept_path, deleting_path)):
            storage.remove_own(spark, path)
    else:
        # A whole-table overwrite deletes before it writes, so stage first.
        staged = storage.new_run_dir(spark, "mart-stage")
        existing = _existing(spark, mart_path, slice_.schema)
        deleting = delete_keys if delete_keys is not None else slice_
        result = merge.without_keys(existing, deleting, keys).unionByName(slice_, allowMissingColumns=True)
        result.write.mode("overwrite").parquet(staged)
        spark.read.schema(result.schema).parquet(staged).write.mode("overwrite").parquet(mart_path)
        storage.remove_own(spark, staged)
    return read_mart(spark, mart_path, slice_.schema)
