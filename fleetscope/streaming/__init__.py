"""Structured Streaming jobs: sample ingestion, bucket means, score-export merging,
per-server alert state and scoring of new buckets.

Sources are folders into which Parquet files of a table arrive
(``<table>*.parquet``). Every sink is a ``foreachBatch`` that overwrites the
micro-batch's own ``batch_id=<k>`` folder, so a batch replayed after a restart
rewrites the same output and nothing is counted twice; the current table is read
back as the latest row per key.
"""
