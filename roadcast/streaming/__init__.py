"""The batch rules run as Structured Streaming queries."""
