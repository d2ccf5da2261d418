"""Column expressions: all built from Spark's own functions, so they stay in whole-stage codegen."""

from orderlake.functions.casts import cast_double, cast_int, cast_timestamp
from orderlake.functions.money import counted_cents, revenue_total
from orderlake.functions.wire import encode_json, format_timestamp, round_price

__all__ = [
    "cast_double",
    "cast_int",
    "cast_timestamp",
    "counted_cents",
    "revenue_total",
    "encode_json",
    "format_timestamp",
    "round_price",
]
