"""Structured Streaming versions of the incremental jobs.

Progress lives in checkpoints under the shared work folder, so a stopped
query restarts where it left off; every micro-batch writes idempotently, so
a batch replayed after a failure leaves the same tables.
"""
