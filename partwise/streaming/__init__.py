"""Incrementally update partitioned tables with Structured Streaming.

These streams don't use watermarks, because late rows must never be dropped. Unbounded state is
therefore stored in partitioned tables, and each batch reads only the part it affects. Spark's
state store holds only aggregates whose key cardinality is bounded by calendar periods.

Every sink is idempotent when a batch is replayed after a restart. Sinks detect replays by batch
ID, so a table is tied to its stream's checkpoint: reset both or neither.
"""
