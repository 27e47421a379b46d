"""How orders and stock stood at any past moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedkeeper.operators import merge

ORDER_STATE = ("order_status", "store_id", "currency", "net_amount")


def order_states(orders: DataFrame) -> DataFrame:
    """Per staged order, the intervals over which its state stayed the same.

    Intervals leave no gap; the last one is open. Of several events at one instant the latest delivery counts.
    """
    first = ["order_id", "order_timestamp"]
    ties = ["ingested_at", *[c for c in orders.columns if c not in (*first, "ingested_at")]]
    events = merge.latest_per_key(orders, first, merge.desc_nulls_last(ties))
    line = Window.partitionBy("order_id").orderBy("order_timestamp")
    state = F.struct(*ORDER_STATE)
    changes = events.withColumn("before", F.lag(state).over(line)).filter(~F.col("before").eqNullSafe(state))
    return changes.select(
        "order_id",
        F.col("order_timestamp").alias("valid_from"),
        F.lead("order_timestamp").over(line).alias("valid_to"),
        *ORDER_STATE,
    )


def stock_balance(movements: DataFrame) -> DataFrame:
    """Per day, location and SKU of staged movements: the balance before and after, and the lowest one in between.

    Movements are summed up by instant and then by day, so the running balance over a SKU's whole
    history has one row for each day.
    """
    place = ["location_id", "sku"]
    moments = movements.groupBy(*place, "movement_date", "movement_timestamp").agg(
        F.sum(F.col("quantity_delta").cast("bigint")).alias("change")
    )
    during = Window.partitionBy(*place, "movement_date").orderBy("movement_timestamp")
    days = (
        moments.withColumn("running", F.sum("change").over(during))
        .groupBy("movement_date", *place)
        .agg(F.sum("change").alias("change"), F.min("running").alias("lowest"))
    )
    earlier = Window.partitionBy(*place).orderBy("movement_date").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.coalesce(F.sum("change").over(earlier), F.lit(0)).cast("bigint")
    return days.withColumn("opening_balance", opening).select(
        "movement_date",
        *place,
        "opening_balance",
        (F.col("opening_balance") + F.col("change")).alias("closing_balance"),
        (F.col("opening_balance") + F.col("lowest")).alias("lowest_balance"),
    )
