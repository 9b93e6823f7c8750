"""Structured Streaming versions of the jobs, with checkpoints and idempotent sinks."""
