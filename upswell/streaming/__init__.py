"""Structured Streaming jobs that update warehouse tables as events arrive."""
