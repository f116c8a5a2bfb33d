"""Batch entry points that write tables, topics and files.

Jobs that maintain a table are safe to rerun, including after a crash. Jobs that append input rows to a topic take a
`label` as an idempotency key. Jobs that export files require a new output directory.
"""
