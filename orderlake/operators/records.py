"""Record-level views of Silver: the current state of each order, repeats and quarantine.

Records are typed Bronze records that keep their line's ``object_key``,
``landed_at`` and ``body`` (and ``element``, the position within an array line),
so every choice between records of one order is repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.money import revenue_total
from orderlake.operators.aggregates import normalised_status, period_start

TYPED = ["order_uuid", "customer_id", "product_name", "price", "status", "created_at"]
LATEST_COLUMNS = TYPED + ["landed_at"]
FINAL_STATUSES = ("COMPLETED", "CANCELLED")


def _is_final(status: Column) -> Column:
    return F.coalesce(normalised_status(status).isin(*FINAL_STATUSES), F.lit(False))


# What settles a tie between records of one object.
WITHIN_OBJECT = ("body", "element")


def precedence(within_object: Sequence[str] = WITHIN_OBJECT) -> Column:
    """The struct whose maximum is the winning record of an order.

    Latest ``landed_at`` first; then a final status (completed or cancelled) over
    others; then the greatest ``object_key`` and ``body`` in binary order; the
    element position settles records of one array line.  The remaining fields
    ride along so the winner's values come out of the same aggregate.  Records
    already reduced to one per order and object need no ``within_object`` columns.
    """
    return F.struct(
        F.col("landed_at"),
        _is_final(F.col("status")).alias("is_final"),
        *[F.col(n) for n in ["object_key", *within_object, *TYPED] if n != "order_uuid"],
    )


def latest_records(records: DataFrame, within_object: Sequence[str] = WITHIN_OBJECT) -> DataFrame:
    """One row per non-NULL order id: the winning record's fields plus its tie-break columns.

    ``max`` over a struct is an algebraic aggregate, combined map-side, so an id
    repeated many times costs one partial row per task.
    """
    won = (
        records.where(F.col("order_uuid").isNotNull())
        .groupBy("order_uuid")
        .agg(F.max(precedence(within_object)).alias("w"))
    )
    return won.select("order_uuid", "w.*").drop("is_final")


def latest_order_state(records: DataFrame) -> DataFrame:
    """The current state of each order: its winning record's six fields and ``landed_at``."""
    return latest_records(records).select(*LATEST_COLUMNS)


def state_history(records: DataFrame) -> DataFrame:
    """Each order's states with the time from which and to which they held.

    The state after a landing time is the winner among the records landed then, since a
    later landing always wins. Neighbouring equal states are one row; ``valid_to`` is NULL
    for the current state.
    """
    fields = [c for c in TYPED if c != "order_uuid"]
    states = (records.where(F.col("order_uuid").isNotNull()).groupBy("order_uuid", "landed_at")
              .agg(F.max(precedence()).alias("w")).select("order_uuid", "landed_at", F.struct(*[F.col("w")[c].alias(c) for c in fields]).alias("state")))
    order = Window.partitionBy("order_uuid").orderBy("landed_at")
    before = F.lag(F.struct("state")).over(order)
    changes = states.withColumn("_before", before).where(F.col("_before").isNull() | ~F.col("state").eqNullSafe(F.col("_before.state")))
    return changes.select("order_uuid", "state.*", F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(order).alias("valid_to"))


def status_transitions(records: DataFrame) -> DataFrame:
    """Orders whose records carry two or more distinct normalised statuses."""
    grouped = (
        records.where(F.col("order_uuid").isNotNull())
        .groupBy("order_uuid")
        .agg(
            F.array_sort(F.collect_set(normalised_status())).alias("statuses"),
            F.count(F.lit(1)).alias("n_records"),
            F.max(precedence()).alias("w"),
        )
    )
    return grouped.where(F.size("statuses") >= 2).select(
        "order_uuid", "statuses", "n_records", normalised_status(F.col("w.status")).alias("final_status")
    )


def duplicate_orders(records: DataFrame) -> DataFrame:
    """Order ids with two or more records: how many, how many distinct versions, and when."""
    version = F.struct(*[F.col(n) for n in TYPED])
    grouped = (
        records.where(F.col("order_uuid").isNotNull())
        .groupBy("order_uuid")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.countDistinct(version).alias("n_versions"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    return grouped.where(F.col("n_records") >= 2)


def quarantine_reason() -> Column:
    """The first reason a typed record cannot be used, or NULL for a clean record.

    ``not_object``: the record does not come from a JSON object (a corrupt line,
    or an array element that is not an object).
    """
    return (
        F.when(~F.col("_object"), F.lit("not_object"))
        .when(F.col("order_uuid").isNull(), F.lit("no_order_id"))
        .when(F.col("price").isNull(), F.lit("bad_price"))
        .when(F.col("created_at").isNull(), F.lit("bad_created_at"))
    )


def landing_lag(producer_offset_hours: int = 7) -> Column:
    """Whole seconds from the placing of an order to its landing.

    ``created_at`` holds the producers' wall time (UTC+``producer_offset_hours``)
    read as UTC, so the instant is ``created_at`` minus the offset.
    """
    offset_us = producer_offset_hours * 3600 * 1_000_000
    return F.expr(f"(unix_micros(landed_at) - unix_micros(created_at) + {offset_us}) div 1000000")


def late_orders(records: DataFrame, late_seconds: int = 3600, producer_offset_hours: int = 7) -> DataFrame:
    """Per UTC landing day: records, records landing later than ``late_seconds``, the largest lag."""
    r = records.where(F.col("created_at").isNotNull()).select(
        period_start("landed_at", "day").alias("period"), landing_lag(producer_offset_hours).alias("lag")
    )
    return r.groupBy("period").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("lag") > late_seconds, 1)).alias("n_late"),
        F.max("lag").alias("max_lag_seconds"),
    )


def late_corrections(records: DataFrame, refresh_seconds: int = 3600) -> DataFrame:
    """Revenue and orders that a refresh every ``refresh_seconds`` first missed, per landing day and day of creation."""
    late = records.where(F.col("created_at").isNotNull() & (landing_lag() > refresh_seconds))
    days = [period_start("landed_at", "day").alias("landing_day"), period_start("created_at", "day").alias("period")]
    return late.groupBy(*days).agg(revenue_total("price").alias("late_revenue"), F.count("order_uuid").alias("late_orders"))
