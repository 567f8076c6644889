"""Structured Streaming jobs. Each takes a streaming DataFrame from any source and returns a writer to start.

Purchases can arrive months late and must not be dropped, so there are no watermarks. Streaming state is therefore
unbounded and should use the RocksDB state store. Tables that micro-batches look up or update are bucketed by user.
"""
