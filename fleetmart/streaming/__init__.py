"""Structured Streaming jobs that incrementally update a store's tables as files arrive.

Telemetry and trips can arrive weeks late and must still be processed, so no job sets a watermark.
Results do not depend on batch sizes, arrival order or restarts.
"""
