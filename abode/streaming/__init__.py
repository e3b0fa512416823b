"""Structured Streaming jobs: ingest, corrections merge and scoring as data arrives.

Each job dedupes with checkpointed streaming state (so a redelivery or a
replayed batch after a restart adds nothing) and writes each micro-batch as
a new attempt under its batch id; readers take one complete attempt per
batch, so a batch replayed after a failure is never counted twice.
"""
