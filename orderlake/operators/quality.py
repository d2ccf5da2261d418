"""Data-quality views of the Bronze landing: parse outcomes, schema drift, object health."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.strict_json import parse_whole
from orderlake.schemas import BRONZE_TEXT, ORDER_FIELDS
from orderlake.sources.bronze import json_text, matches_orders_glob

SILVER_OF_TEXT = {
    "order_uuid": "order_id",
    "customer_id": "customer_id",
    "product_name": "product_name",
    "price": "price",
    "status": "status",
    "created_at": "created_at",
}


def quality_report(paired: DataFrame) -> DataFrame:
    """Per Silver column: rows, NULLs, values present as text but not typed, corrupt lines.

    ``paired`` holds each record's text fields (``t_<field>``), its typed Silver
    columns and ``_corrupt_record``.  One global aggregate computes every count in
    a single pass; ``stack`` then turns the counts into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.count("_corrupt_record").alias("n_corrupt")]
    for silver_col, text_col in SILVER_OF_TEXT.items():
        aggs.append(F.count(F.when(F.col(silver_col).isNull(), 1)).alias(f"null_{silver_col}"))
        unparsed = F.col(f"t_{text_col}").isNotNull() & F.col(silver_col).isNull()
        aggs.append(F.count(F.when(unparsed, 1)).alias(f"bad_{silver_col}"))
    counts = paired.agg(*aggs)
    pieces = ", ".join(f"'{c}', null_{c}, bad_{c}" for c in SILVER_OF_TEXT)
    stacked = counts.selectExpr(
        "n_rows", "n_corrupt", f"stack({len(SILVER_OF_TEXT)}, {pieces}) AS (column_name, n_null, n_unparsed)"
    )
    return stacked.select("column_name", "n_rows", "n_null", "n_unparsed", "n_corrupt")


def _is_object(text: Column) -> Column:
    return text.startswith("{") & parse_whole(text, BRONZE_TEXT).isNotNull()


def _is_array(text: Column) -> Column:
    return text.startswith("[") & parse_whole(text, T.ArrayType(T.StringType())).isNotNull()


def object_stats(lines: DataFrame) -> DataFrame:
    """Per landed object: read by the batch job or not, lines, blank lines, lines that are not JSON."""
    text = json_text("body")
    blank = F.col("body").rlike(r"^\s*$")
    not_object = ~blank & ~(_is_object(text) | _is_array(text))
    return lines.groupBy("object_key").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(blank, 1)).alias("n_blank"),
        F.count(F.when(not_object, 1)).alias("n_not_object"),
    ).select(
        "object_key",
        matches_orders_glob(F.col("object_key")).alias("matches_glob"),
        "landed_at",
        "n_lines",
        "n_blank",
        "n_not_object",
    )


def unknown_fields(lines: DataFrame) -> DataFrame:
    """Top-level field names beyond the six order fields, with the number of objects carrying each.

    Each JSON object counts once, an array line counting each element; lines
    that are neither valid objects nor arrays carry no fields.
    """
    text = json_text("body")
    objects = (
        F.when(_is_object(text), F.array(text))
        .when(text.startswith("["), parse_whole(text, T.ArrayType(T.StringType())))
    )
    per_object = lines.select(F.explode(objects).alias("obj"))
    keys = per_object.select(F.explode(F.array_distinct(F.json_object_keys("obj"))).alias("field_name"))
    return (
        keys.where(~F.col("field_name").isin(*ORDER_FIELDS))
        .groupBy("field_name")
        .agg(F.count(F.lit(1)).alias("n_objects"))
    )
