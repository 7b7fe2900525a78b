"""Structured Streaming jobs: scoring request payloads and monitoring input
windows, both restartable from their checkpoints."""
