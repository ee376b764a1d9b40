"""Structured Streaming versions of the recurring jobs.

All streams read new files from a folder (or file pattern) with an explicit schema,
process each micro-batch with ``foreachBatch`` and keep their progress in a
checkpoint. Every batch writes its output into its own ``batch_id=N`` partition
(overwriting it), so a batch replayed after a restart replaces exactly what it wrote
before. State tables are split into key-hash buckets and a batch rewrites only the
buckets it touches, with idempotent updates: nothing is applied or counted twice.
"""
