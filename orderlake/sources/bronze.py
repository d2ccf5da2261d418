"""The batch Bronze landing area, read the way a JSON Lines reader reads it.

Bronze is a set of objects under ``orders/``, one order per object or bulk
exports of many lines.  The landing table holds one row per text line with the
object's key and landing time.  ``json_records`` turns those lines into order
records with the six fields as text, keeping the line's object key, landing time
and text beside each record so that record-level reports can trace it.

Rules, those of a JSON Lines reader:
  * only objects whose key matches ``orders/*.json`` are read (one level under
    ``orders/``, lower-case ``.json``);
  * blank lines give nothing;
  * a line holding a JSON array gives one record per element (all NULL fields for
    an element that is not an object);
  * any other line gives one record: its fields if it is a JSON object (a leading
    byte-order mark and surrounding white space ignored), else all NULL with the
    line's text in ``_corrupt_record``.

Parsing is one ``from_json`` per object line (arrays and fractional ids, both rare,
take more), JVM-side; nothing leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.strict_json import parse_whole, quote_numbers
from orderlake.schemas import BRONZE_TEXT, ORDER_FIELDS
from orderlake.session import table_path

# Keys the batch job reads: one level under orders/, lower-case .json suffix.
ORDERS_GLOB_REGEX = r"^orders/[^/]+\.json$"
ORDERS_PREFIX = "orders/"
LANDING_TABLE = "landed_orders"

# JSON white space and the byte-order mark, trimmed from both ends of a line.
_TRIM_CHARS = " \t\r\n\ufeff"
# Numbers with a fraction or exponent and -0: those whose written form parsing can change.
_FRACTION = r"[0-9][.eE]|-0"
_FRACTION_ID = r'"order_id"\s*:\s*(?:-?[0-9]+[.eE]|-0)'


def read_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """All landed lines: object_key, landed_at, body."""
    return spark.read.parquet(table_path(root, LANDING_TABLE))


def matches_orders_glob(object_key: Column | str = "object_key") -> Column:
    """True for keys the batch job reads (``orders/*.json``)."""
    key = F.col(object_key) if isinstance(object_key, str) else object_key
    # The prefix test is pushed to the Parquet scan; the regex settles the rest.
    return key.startswith(ORDERS_PREFIX) & key.rlike(ORDERS_GLOB_REGEX)


def orders_glob_lines(lines: DataFrame) -> DataFrame:
    """Lines of objects matching ``orders/*.json``."""
    return lines.where(matches_orders_glob())


def spread_for_parse(lines: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Spread lines over the session's cores when the scan yields fewer splits than that.

    JSON parsing is CPU-bound and a Parquet row group is the smallest scan split,
    so a landing table written as a few large row groups would be parsed by a few
    tasks.  Only then are lines dealt round-robin into one partition per core,
    which stays balanced even when one object holds most lines (Spark sorts
    before a round-robin split, so a retried task gets the same rows).  A scan
    over many files already has enough splits and is left as it is, no shuffle.

    ``scan`` is the stored table behind ``lines`` when a join lies between them:
    counting the splits of a join would run it.
    """
    if lines.isStreaming:
        return lines
    cores = lines.sparkSession.sparkContext.defaultParallelism
    splits = (lines if scan is None else scan).rdd.getNumPartitions()
    return lines if splits >= cores else lines.repartition(cores)


def json_text(body: Column | str = "body") -> Column:
    """The line's JSON text: a leading byte-order mark and surrounding JSON white space removed.

    One ``trim`` over a character set, with no regular expression.
    """
    b = F.col(body) if isinstance(body, str) else body
    return F.trim(b, F.lit(_TRIM_CHARS))


def _record(fields: Column | None, is_object: bool, corrupt: Column | None = None) -> Column:
    """One record struct: the six text fields (all NULL when ``fields`` is None), a flag
    telling whether it came from a JSON object, and the corrupt line text if any."""
    values = [
        (fields[n] if fields is not None else F.lit(None).cast("string")).alias(n) for n in ORDER_FIELDS
    ]
    corrupt_col = corrupt if corrupt is not None else F.lit(None).cast("string")
    return F.struct(*values, F.lit(is_object).alias("_object"), corrupt_col.alias("_corrupt_record"))


def _mixed_array(text: Column) -> Column:
    """Records of an array line that holds more than objects: NULL fields for the other elements.

    As text, an object and a string that spells one look the same, so the
    elements' types are taken from a second parse.
    """
    kinds = F.transform(
        F.try_variant_get(F.try_parse_json(text), "$", "array<variant>"), lambda v: F.schema_of_variant(v).startswith("OBJECT")
    )

    def element(e: Column, is_object: Column) -> Column:
        return F.when(is_object, _record(parse_whole(e, BRONZE_TEXT), True)).otherwise(_record(None, False))

    return F.zip_with(parse_whole(text, T.ArrayType(T.StringType())), kinds, element)


def _with_records(lines: DataFrame, text: str, name: str) -> DataFrame:
    """Adds ``name``, the array of records in the line's JSON ``text``.

    Each parse runs only for lines of its shape, and in its own projection, so
    the optimizer does not copy it into several expressions.
    """
    is_object, is_array = F.col(text).startswith("{"), F.col(text).startswith("[")
    one, many, mixed = f"{name}_one", f"{name}_many", f"{name}_mixed"
    parsed = lines.withColumns({
        one: F.when(is_object, parse_whole(F.col(text), BRONZE_TEXT)),
        many: F.when(is_array, parse_whole(F.col(text), T.ArrayType(BRONZE_TEXT))),
    }).withColumn(mixed, F.when(is_array & F.col(many).isNull(), _mixed_array(F.col(text))))
    records = (
        F.when(F.col(one).isNotNull(), F.array(_record(F.col(one), True)))
        .when(F.col(many).isNotNull(), F.transform(many, lambda r: _record(r, True)))
        .when(F.col(mixed).isNotNull(), F.col(mixed))
        .otherwise(F.array(_record(None, False, F.col("body"))))
    )
    return parsed.withColumn(name, records).drop(one, many, mixed)


def _as_written(parsed: Column, quoted: Column) -> Column:
    """A record whose numbers keep their written form, from its parse with and without quoted numbers."""
    def value(name: str) -> Column:
        scalar = ~parsed[name].startswith("{") & ~parsed[name].startswith("[")
        return F.when(scalar, quoted[name]).otherwise(parsed[name]).alias(name)

    return F.struct(*[value(n) for n in ORDER_FIELDS], parsed["_object"].alias("_object"),
                    parsed["_corrupt_record"].alias("_corrupt_record"))


def json_records(lines: DataFrame, exact_numbers: bool = False, scan: DataFrame | None = None) -> DataFrame:
    """Parse landed lines into order records with the six fields as text.

    Output: every input column, then ``element`` (position within an array line,
    0 otherwise), the six order fields as text, ``_object`` (the record came from
    a JSON object) and ``_corrupt_record`` (the line's text when the line is
    neither a JSON object nor an array).  An array element that is not an object
    gives a record of NULL fields.  An ``order_id`` keeps the written form of a
    number; other numbers come in Java's form (``1e+16`` as ``1.0E16``), which types
    to the same value, unless ``exact_numbers`` asks for their written form too.
    Lines where the two forms can differ are parsed a second time.  ``scan`` is
    passed to ``spread_for_parse``.
    """
    texts = (
        spread_for_parse(lines, scan)
        .where(F.col("body").isNotNull())
        .withColumn("_text", json_text("body"))
        .where(F.col("_text") != "")
    )
    parsed = _with_records(texts, "_text", "_records")
    changed = F.col("_text").rlike(_FRACTION if exact_numbers else _FRACTION_ID)
    parsed = parsed.withColumn("_quoted_text", F.when(changed, quote_numbers(F.col("_text"))))
    parsed = _with_records(parsed, "_quoted_text", "_quoted")
    written = F.zip_with("_records", "_quoted", _as_written)
    records = F.when(F.col("_quoted_text").isNull(), F.col("_records")).otherwise(written)
    # posexplode_outer, then dropping the NULL element of an empty array: a plain
    # posexplode makes the optimizer add a size(array) > 0 filter that repeats the
    # whole JSON parse, doubling its cost per line.
    exploded = parsed.select(*lines.columns, F.posexplode_outer(records).alias("element", "_r"))
    exploded = exploded.where(F.col("element").isNotNull())
    return exploded.select(*lines.columns, "element", *[F.col("_r")[n].alias(n) for n in [*ORDER_FIELDS, "_object", "_corrupt_record"]])


def json_scan(spark: SparkSession, root: str, exact_numbers: bool = True) -> DataFrame:
    """Read the Bronze orders as a JSON Lines reader would: six text fields and ``_corrupt_record``."""
    records = json_records(orders_glob_lines(read_landed_lines(spark, root)).select("body"), exact_numbers)
    return records.select(*ORDER_FIELDS, "_corrupt_record")


def landed_lines_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of a bucket's ``orders`` folder (``*.json``, not its subfolders) as landing-table rows.

    ``object_key`` is ``orders/`` and the file's name, ``landed_at`` the modification time.
    Only a line feed ends a line; byte-order marks, carriage returns and blank lines
    stay. Objects are read whole, since line readers drop a byte-order mark: an object
    must fit a task's memory. Names that begin with a dot or an underscore are hidden
    files to Spark and not read.
    """
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=False)
    # File names come percent-encoded, except for the plus sign.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    text = F.when(F.col("value").endswith("\n"), F.expr("left(value, char_length(value) - 1)")).otherwise(F.col("value"))
    return files.where("value != ''").select(
        F.concat(F.lit(ORDERS_PREFIX), name).alias("object_key"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.explode(F.split(text, "\n", -1)).alias("body"),
    )
