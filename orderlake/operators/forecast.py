"""Daily demand forecasts from orders that land late.

The latest days are incomplete when a forecast is made: many of their orders have not
landed yet. The share still to come is estimated from how late earlier orders landed, and
each day counts only as far as it is known. A product's level is then its orders, recent
days weighing more, divided by the days they stand for; a weekly pattern shared by all
products spreads the level over the coming days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400
HORIZON = 7
# Days of creation that a forecast looks back on.
HISTORY = 182
# Orders that land later than this many days count as landed then.
LONGEST_DELAY = 60
# Age in days at which a day weighs half as much as the latest.
HALF_LIFE = 28
# Days at the average level that each product and each weekday starts from.
PRODUCT_PRIOR = 1
WEEKDAY_PRIOR = 4


def _day(ts: str) -> Column:
    """Number of the UTC day that holds ``ts``."""
    return F.floor(F.unix_seconds(ts) / DAY)


def _day_number(origin: dt.date) -> int:
    return (origin - dt.date(1970, 1, 1)).days


def landed_before(orders: DataFrame, origin: dt.date, key: str) -> DataFrame:
    """``key, age, delay, n``: orders landed before ``origin``, by days since and days until they landed.

    ``age`` is the number of days from the day of creation to the origin.
    """
    known = orders.where(_day("landed_at") < _day_number(origin))
    age, delay = F.lit(_day_number(origin)) - _day("created_at"), _day("landed_at") - _day("created_at")
    return known.groupBy(key, age.cast("int").alias("age"), delay.cast("int").alias("delay")).agg(F.count("*").alias("n"))


def _weekday(age: Column) -> Column:
    """Days until the same weekday comes round, from the origin on."""
    return F.pmod(-age, F.lit(7))


def known_days(counts: DataFrame, span: int) -> DataFrame:
    """``age, share`` for the ``span`` days before the origin: the share of a day's orders that has landed.

    Among the orders of days older than ``d`` days that landed within ``d`` days, some took
    exactly ``d``; a day of age ``d`` still lacks that part, and those of all longer delays.
    Each part rests only on days old enough to show it.
    """
    delay = F.greatest("delay", F.lit(0))
    seen = counts.where(F.col("age").between(1, span)).groupBy("age", F.least(delay, F.lit(LONGEST_DELAY)).alias("delay")).agg(F.sum("n").alias("n"))
    steps = seen.where(F.col("delay") < F.col("age")).select("delay", "n", F.explode(F.expr(f"sequence(delay, least(age - 1, {LONGEST_DELAY}))")).alias("step"))
    late = steps.groupBy("step").agg((F.sum(F.when(F.col("delay") == F.col("step"), F.col("n")).otherwise(0)) / F.sum("n")).alias("part"))
    ages = counts.sparkSession.range(1, span + 1).select(F.col("id").cast("int").alias("age"))
    landed = F.greatest(1 - F.coalesce("part", F.lit(0.0)), F.lit(1e-6))
    # At most ``HISTORY`` rows.
    older = Window.orderBy(F.desc("age"))
    return ages.join(late, ages["age"] == late["step"], "left").select("age", F.exp(F.sum(F.log(landed)).over(older)).alias("share"))


def forecast(counts: DataFrame, origin: dt.date, key: str) -> DataFrame:
    """``key, period, expected_orders`` for the seven days from ``origin``.

    ``counts`` are stored rows of ``landed_before``. Each key in them gets all seven days,
    also one whose orders are all older than the history; figures are never negative.
    Days before the first landing are left out, since only their latest orders are known.
    """
    facts = counts.agg(F.max(F.col("age") - F.col("delay")).alias("first_landing"), F.countDistinct(key).alias("keys")).first()
    span = max(1, min(HISTORY, facts["first_landing"] or 1))
    weight = F.pow(F.lit(0.5), F.col("age") / HALF_LIFE)
    recent = counts.where(F.col("age").between(1, span))
    totals = recent.groupBy("age").agg(F.sum("n").alias("n"))
    days = known_days(counts, span).join(totals, "age", "left").fillna(0, ["n"]).select("*", weight.alias("weight"), _weekday(F.col("age")).alias("weekday"))
    level = days.agg(F.try_divide(F.sum(F.col("weight") * F.col("n")), F.sum(F.col("weight") * F.col("share")))).first()[0] or 0.0
    orders = F.sum("n") / level if level else F.sum("share")
    week = days.groupBy("weekday").agg(((orders + WEEKDAY_PRIOR) / (F.sum("share") + WEEKDAY_PRIOR)).alias("factor"))
    week = counts.sparkSession.range(HORIZON).select(F.col("id").cast("int").alias("weekday")).join(week, "weekday", "left").fillna(1.0, ["factor"])
    # Days that the orders since a given age stand for; at most ``HISTORY`` rows.
    stands_for = days.join(week, "weekday").select(
        F.col("age").alias("first_age"), F.sum(F.col("weight") * F.col("share") * F.col("factor")).over(Window.orderBy("age")).alias("days"))
    is_recent = F.col("age").between(1, span)
    sold = counts.groupBy(key).agg(F.sum(F.when(is_recent, F.col("n") * weight).otherwise(0.0)).alias("sold"),
                                   F.coalesce(F.max(F.when(is_recent, F.col("age"))), F.lit(span)).alias("first_age"))
    average = level / max(1, facts["keys"])
    levels = sold.join(F.broadcast(stands_for), "first_age").select(
        key, ((F.col("sold") + PRODUCT_PRIOR * average) / (F.col("days") + PRODUCT_PRIOR)).alias("level"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(HORIZON - 1))).alias("weekday")
    period = F.timestamp_seconds((F.lit(_day_number(origin)) + F.col("weekday")) * F.lit(DAY).cast("long"))
    return levels.select(key, "level", ahead).join(F.broadcast(week), "weekday").select(key, period.alias("period"), (F.col("level") * F.col("factor")).alias("expected_orders"))
