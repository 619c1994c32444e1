"""Structured Streaming versions of the daily outputs and landing monitors.

Every query here reads landed raw rows as a stream, keeps its progress in a checkpoint
folder and resumes from it after a stop. No row is ever dropped for lateness: where a
result must stay exact for rows landing days late, the query keeps its state without a
watermark (a RocksDB state store is the recommended provider for large state).
"""
