"""Structured Streaming services that incrementally update warehouse tables.

Late rows are never dropped unless a service documents otherwise. Without a watermark, Spark's
state store would grow without bound, so long-lived state is persisted in tables instead.
"""
