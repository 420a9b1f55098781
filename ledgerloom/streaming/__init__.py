"""Streaming jobs that update tables incrementally as files arrive.

Each function starts a query that processes all data that has arrived since its last run, then
stops. Every micro-batch publishes once, and replaying one after a failure is idempotent, so the
resulting tables do not depend on how the input was split into micro-batches.
"""
