"""Structured Streaming jobs. Offsets and state are stored in Spark checkpoints, using RocksDB for large state.

Order-independent jobs have a `start` method, which takes a streaming DataFrame and returns the running query. By
default the query processes the available data and stops; with `every="1 minute"` it keeps running. The detector and
notifier depend on arrival order; see `ordered`. Restarting any job on the same directories resumes where it stopped,
with exactly-once semantics.
"""
