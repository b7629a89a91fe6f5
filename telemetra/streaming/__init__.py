"""Structured Streaming jobs: the same transformations as the batch jobs, run
incrementally with checkpoints, watermarks and state stores."""
