"""Structured Streaming jobs.

Every job reads its source with a declared schema, checkpoints its
progress, and writes each micro-batch to a folder named by the batch id
(overwritten on retry, so a replayed batch changes nothing). Aggregating
jobs write per-batch partial aggregates that merge associatively; readers
merge them, which gives the same result however the input was split into
batches or runs.
"""
