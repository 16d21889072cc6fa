"""Structured Streaming queries: running, previewing and the stateful per-user operators."""
