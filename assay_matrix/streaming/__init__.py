"""Incremental versions of the cell and count jobs, for records that keep arriving.

Delivery files land in a folder and are read with Structured Streaming's
file source; its checkpoint records which files were processed, so a
restarted job neither loses nor re-reads a file. State lives in Spark's
state store, and every micro-batch upserts the keys it changed into a stored
table (``store.EpochTable``).
"""
