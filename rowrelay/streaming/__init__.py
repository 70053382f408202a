"""Structured Streaming jobs. Each one is safe to stop, restart and replay."""
