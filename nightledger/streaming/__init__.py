"""Structured Streaming versions of the warehouse loads and fraud rules.

Rows may arrive days late and must not be dropped, so no watermark could safely evict state from
Spark's state store. State is kept in warehouse tables partitioned by event date instead. Each
micro-batch reads only the affected partitions and commits its changes atomically with its batch ID.
"""
