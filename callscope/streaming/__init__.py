"""Continuous and incremental jobs built on Structured Streaming and upserts."""
