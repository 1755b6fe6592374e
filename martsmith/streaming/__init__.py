"""Incremental (Structured Streaming) versions of the monitors and loaders."""
