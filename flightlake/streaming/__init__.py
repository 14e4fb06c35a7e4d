"""Structured Streaming jobs that keep tables up to date as data arrives.

Snapshots can arrive many hours late and must still be processed, so no job uses a watermark. State
with one row per hour or aircraft is kept in Spark's state store. Where state would grow with the
full history, the stored table serves as the state, and a batch reads only the affected partitions.

Batch writes are idempotent, so a restart neither loses nor duplicates data.
"""
