"""Structured Streaming versions of the loads.

Late rows are never dropped, so there are no watermarks, and most state is stored in warehouse tables.
Every micro-batch is idempotent, which gives exactly-once results across restarts.
"""
