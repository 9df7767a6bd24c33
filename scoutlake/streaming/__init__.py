"""Structured Streaming versions of the incremental jobs.

Logs arrive as directories of immutable files (a file stream ignores lines
appended to a file it has already read).  Every sink is keyed by batch or
merged idempotently, so a micro-batch replayed after a failure is harmless."""
