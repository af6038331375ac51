"""Structured Streaming forms of the flow: replay-safe sinks, keyed state and loaders."""
