"""Persisted results that are updated incrementally from named batches instead of being rebuilt.

Applying a batch is idempotent, and an interrupted batch is completed by the next call.
"""
