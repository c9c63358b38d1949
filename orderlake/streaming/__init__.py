"""Streaming queries that incrementally update tables as Bronze files arrive.

Late data is never dropped, so no stream uses event-time watermarks. Streams that need only the latest
row per key keep it in Spark's state store. Streams that maintain totals must also retract a key's
previous contribution, which an aggregation does not emit, so they keep their state in lake tables.
In both cases, a micro-batch writes only the affected keys.
"""
