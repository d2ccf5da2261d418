"""Settings that let every scan, sink and checkpoint use an S3-compatible object store.

Paths then use the ``s3a://bucket/...`` scheme.  Credentials come from the
caller or, when none are given, from Hadoop's default credential provider chain
(environment, instance profile, ...); nothing is hard-coded.  The settings must
be applied when the session is built, since Hadoop file systems are cached per
session.  Needs ``hadoop-aws`` (matching the Hadoop version) on the classpath.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

S3A_IMPL = "org.apache.hadoop.fs.s3a.S3AFileSystem"


def s3a_settings(
    endpoint: str | None = None,
    access_key: str | None = None,
    secret_key: str | None = None,
    path_style: bool = True,
    extra: dict[str, str] | None = None,
) -> dict[str, str]:
    """``spark.hadoop.fs.s3a.*`` settings for an S3-compatible endpoint."""
    conf = {"spark.hadoop.fs.s3a.impl": S3A_IMPL, "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower()}
    if endpoint:
        conf["spark.hadoop.fs.s3a.endpoint"] = endpoint
    if (access_key is None) != (secret_key is None):
        raise ValueError("give both access_key and secret_key, or neither")
    if access_key is not None:
        conf["spark.hadoop.fs.s3a.access.key"] = access_key
        conf["spark.hadoop.fs.s3a.secret.key"] = secret_key
    for k, v in (extra or {}).items():
        conf[k if k.startswith("spark.") else f"spark.hadoop.fs.s3a.{k}"] = v
    return conf


def with_settings(builder: SparkSession.Builder, conf: dict[str, str]) -> SparkSession.Builder:
    """Apply settings to a session builder."""
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder
