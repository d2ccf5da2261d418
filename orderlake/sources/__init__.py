"""Readers and writers: Bronze landing lines, the order message source, Parquet tables."""
