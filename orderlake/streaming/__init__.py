"""Structured Streaming: the order-topic ingest, stateful aggregates and sink upkeep.

Transforms here are plain DataFrame functions that work on streaming and batch
input alike; the ``start_*`` functions attach sinks, checkpoints and triggers.
"""
