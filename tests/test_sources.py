"""Connector settings and options, checked without a live service."""

from __future__ import annotations

import pytest

from orderlake.sources.object_store import s3a_settings
from orderlake.streaming import ingest


def test_s3a_settings_from_caller():
    # Made-up credentials for the test.
    conf = s3a_settings("http://store:9000", "test-key", "test-secret", extra={"connection.maximum": "200"})
    assert conf["spark.hadoop.fs.s3a.endpoint"] == "http://store:9000"
    assert conf["spark.hadoop.fs.s3a.access.key"] == "test-key"
    assert conf["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert conf["spark.hadoop.fs.s3a.connection.maximum"] == "200"


def test_s3a_settings_without_credentials_use_provider_chain():
    conf = s3a_settings("http://store:9000")
    assert "spark.hadoop.fs.s3a.access.key" not in conf
    with pytest.raises(ValueError):
        s3a_settings(access_key="only-one")


def test_message_source_options_pass_through(spark):
    from orderlake.sources.messages import kafka_source

    # The Kafka connector is not on this classpath: building the reader must fail only at load time,
    # naming the data source, after every option was accepted.
    with pytest.raises(Exception) as info:
        kafka_source(spark, "broker:9092", "orders", {"minPartitions": "64", "startingOffsets": "earliest"})
    assert "kafka" in str(info.value).lower()


def test_stream_rows_have_the_silver_shape(spark, sf001):
    from orderlake.plans.streams import stream_rows

    assert stream_rows(spark, sf001).schema.simpleString() == (
        "struct<order_id:string,product_name:string,price:double,quantity:int,timestamp:string>"
    )
    assert ingest.ID_COLUMNS == ["topic", "partition", "offset"]
