"""Structured Streaming versions of the warehouse loads.

Each stream reads arriving Parquet files with the declared schema and hands
every micro-batch to a ``foreachBatch`` handler.  Progress lives in the
query's checkpoint; every write a handler makes is keyed by the batch id,
so a batch replayed after a restart overwrites its own earlier attempt
instead of adding to it, and reads of earlier state only look at batches
before the current one.
"""
