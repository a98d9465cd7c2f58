"""Structured Streaming jobs: file landings to tables, with sinks that survive restarts."""
