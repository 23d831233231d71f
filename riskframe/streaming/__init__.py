"""Structured Streaming: the consumer, its replay-safe batch sink, stream views and the upload publisher."""
