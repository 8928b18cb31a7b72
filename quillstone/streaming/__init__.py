"""Structured Streaming jobs: landing files into bronze and silver, snapshot volume
monitoring, and request scoring. Each keeps its progress in a checkpoint folder, so a
restart takes every input exactly once, and writes micro-batches keyed by batch id, so
a replayed batch is harmless."""
