"""Structured Streaming: the stateful detector, idempotent sinks, bounded
replays with end-of-input flush, and the streaming jobs."""
