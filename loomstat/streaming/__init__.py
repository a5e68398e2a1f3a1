"""Structured Streaming versions of the counting, fitting and packing jobs.

Every stream keeps its progress in a checkpoint location and writes through
sinks that are idempotent per micro-batch (epoch): a batch replayed after a
failure or restart overwrites its own output instead of adding to it, so the
final state equals the batch job over all input rows.
"""
