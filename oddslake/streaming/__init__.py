"""Structured Streaming versions of the ingest jobs.

Each stream checkpoints its progress in the shared folder and writes its
micro-batches with ``foreachBatch``, so every batch can reload the market
token index (new markets become visible between batches) and run the same
DataFrame code as the batch jobs.
"""
