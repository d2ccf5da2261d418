"""Projections between the order shapes."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.casts import cast_double, cast_int, cast_timestamp
from orderlake.schemas import MESSAGE_COLUMNS, ORDER_FIELDS

SILVER_TYPED = ["order_uuid", "customer_id", "product_name", "price", "status", "created_at"]


def project_rename(records: DataFrame) -> DataFrame:
    """The six order columns in order, ``order_id`` renamed to ``order_uuid``; the rest dropped."""
    return records.select(
        F.col("order_id").alias("order_uuid"), *[F.col(n) for n in ORDER_FIELDS[1:]]
    )


def typed_fields() -> list[Column]:
    """The six Silver columns typed from the text fields of a Bronze record."""
    return [
        F.col("order_id").alias("order_uuid"),
        cast_int("customer_id").alias("customer_id"),
        F.col("product_name"),
        cast_double("price").alias("price"),
        F.col("status"),
        cast_timestamp("created_at").alias("created_at"),
    ]


def processing_time(stamp: _dt.datetime | None = None) -> Column:
    """One processing instant for the whole query, or a fixed one (tests)."""
    if stamp is None:
        return F.current_timestamp()
    return F.lit(stamp).cast("timestamp")


def to_silver(records: DataFrame, stamp: _dt.datetime | None = None, keep: list[str] | None = None) -> DataFrame:
    """Type Bronze records into Silver rows, stamping ``processed_at``.

    ``keep`` lists record columns (such as ``object_key`` or ``landed_at``) to carry
    in front of the Silver columns; by default only the Silver columns remain.
    No record is removed: repeats and records with unusable fields stay.
    """
    extra = [F.col(c) for c in (keep or [])]
    return records.select(*extra, *typed_fields(), processing_time(stamp).alias("processed_at"))


def typed_records(records: DataFrame, keep: list[str]) -> DataFrame:
    """Bronze records typed as Silver (without ``processed_at``), with the ``keep`` columns first."""
    return records.select(*[F.col(c) for c in keep], *typed_fields())


def flatten_struct(df: DataFrame, struct_col: str, keep: list[str] | None = None) -> DataFrame:
    """Lift a struct's fields to top-level columns; a NULL struct gives NULL fields."""
    return df.select(*[F.col(c) for c in (keep or [])], f"{struct_col}.*")


def message_columns(df: DataFrame) -> DataFrame:
    """Just the five message payload columns, in order."""
    return df.select(*MESSAGE_COLUMNS)
