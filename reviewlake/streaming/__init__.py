"""Structured Streaming jobs: one checkpoint per query, append sinks, watermarked state."""
