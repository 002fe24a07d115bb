"""Structured Streaming jobs that update warehouse tables as the feeds arrive."""
