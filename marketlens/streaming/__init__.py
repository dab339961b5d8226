"""Structured Streaming jobs over landed bar feeds.

Every job reads a folder of landed Parquet files as a stream (files are
taken in arrival order, which is ``ingested_at`` order), keeps its progress
in a checkpoint folder, and writes through a sink that makes replays
harmless: Spark's file sink with its commit log, or merges that are
idempotent.  A stopped job restarted with
the same checkpoint neither loses nor repeats rows.

``run_available`` processes everything landed so far and stops
(``Trigger.AvailableNow``); the same queries run continuously with any other
trigger.
"""
