"""Command line for the jobs, for ``spark-submit`` or ``python -m orderlake``.

    python -m orderlake bronze-to-silver --bronze s3a://lake/orders --silver s3a://lake/silver/orders
    python -m orderlake silver-to-gold --silver s3a://lake/silver/orders --gold s3a://lake/gold/revenue
    python -m orderlake report --gold s3a://lake/gold/revenue --top 20
    python -m orderlake gold-by-time --silver s3a://lake/silver/orders --out s3a://lake/gold/revenue_by_day --grain day
    python -m orderlake full-refresh --bronze s3a://lake/orders --silver ... --gold ...
    python -m orderlake stream-to-silver --kafka broker:9092 --topic orders --sink ... --checkpoint ...

``--bronze`` is a folder of landed ``*.json`` objects, or with ``--landing-table`` a Parquet table
of landed lines (object_key, landed_at, body).  The session comes from ``spark-submit``'s settings.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession


def _bronze_lines(spark: SparkSession, args) -> DataFrame | None:
    return spark.read.parquet(args.bronze) if args.landing_table else None


def _silver(spark: SparkSession, args) -> None:
    from orderlake.plans import batch
    from orderlake.sources.tables import parquet_overwrite

    lines = _bronze_lines(spark, args)
    if lines is not None:
        batch.bronze_to_silver(spark, lines, args.silver)
    else:
        parquet_overwrite(batch.silver_from_json_files(spark, args.bronze), args.silver)


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="orderlake", description="Order lakehouse jobs on Spark.")
    sub = p.add_subparsers(dest="job", required=True)
    b = sub.add_parser("bronze-to-silver", help="type every landed order into Silver (overwrite)")
    b.add_argument("--bronze", required=True)
    b.add_argument("--landing-table", action="store_true")
    b.add_argument("--silver", required=True)
    g = sub.add_parser("silver-to-gold", help="revenue and order count per product (overwrite)")
    g.add_argument("--silver", required=True)
    g.add_argument("--gold", required=True)
    t = sub.add_parser("gold-by-time", help="revenue and order count per UTC period of a Silver table (overwrite)")
    t.add_argument("--silver", required=True)
    t.add_argument("--out", required=True)
    t.add_argument("--grain", default="day", help="year, quarter, month, week, day, hour, minute or second")
    r = sub.add_parser("report", help="print the top products of a Gold table")
    r.add_argument("--gold", required=True)
    r.add_argument("--top", type=int, default=20)
    f = sub.add_parser("full-refresh", help="Silver then Gold from all of Bronze, stopping at the first failure")
    f.add_argument("--bronze", required=True)
    f.add_argument("--landing-table", action="store_true")
    f.add_argument("--silver", required=True)
    f.add_argument("--gold", required=True)
    s = sub.add_parser("stream-to-silver", help="ingest the order topic into streaming Silver")
    s.add_argument("--kafka", help="bootstrap servers; without it --source-folder is read as a file stream")
    s.add_argument("--topic", default="orders")
    s.add_argument("--source-folder")
    s.add_argument("--sink", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--trigger", default="available-now", help="'available-now' or a processing interval such as '1 minute'")
    s.add_argument("--option", action="append", default=[], help="source option key=value, repeatable")
    args = p.parse_args(argv)

    spark = SparkSession.builder.appName(f"orderlake-{args.job}").getOrCreate()
    from orderlake.plans import batch

    if args.job == "bronze-to-silver":
        _silver(spark, args)
    elif args.job == "silver-to-gold":
        batch.silver_to_gold(spark, args.silver, args.gold)
    elif args.job == "gold-by-time":
        from orderlake.operators.aggregates import revenue_by_time
        from orderlake.sources.tables import parquet_overwrite

        parquet_overwrite(revenue_by_time(spark.read.parquet(args.silver), args.grain), args.out)
    elif args.job == "report":
        batch.revenue_report(spark, args.gold, args.top).show(args.top, truncate=False)
    elif args.job == "full-refresh":
        lines = _bronze_lines(spark, args)
        if lines is None:
            from orderlake.sources.tables import parquet_overwrite

            silver = batch.silver_from_json_files(spark, args.bronze)
            if silver.isEmpty():
                raise batch.EmptyBronzeError(f"no landed *.json object under {args.bronze}")
            parquet_overwrite(silver, args.silver)
            batch.silver_to_gold(spark, args.silver, args.gold)
        else:
            batch.full_refresh(spark, lines, args.silver, args.gold)
    elif args.job == "stream-to-silver":
        from orderlake.sources.messages import envelope_stream, kafka_source
        from orderlake.streaming.ingest import run_to_end, stream_to_silver

        options = dict(o.split("=", 1) for o in args.option)
        if args.kafka:
            source = kafka_source(spark, args.kafka, args.topic, options)
        elif args.source_folder:
            source = envelope_stream(spark, args.source_folder)
        else:
            p.error("give --kafka or --source-folder")
        trigger = {"availableNow": True} if args.trigger == "available-now" else {"processingTime": args.trigger}
        q = stream_to_silver(spark, source, args.sink, args.checkpoint, trigger)
        if args.trigger == "available-now":
            run_to_end(q)
        else:
            q.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
