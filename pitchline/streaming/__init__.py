"""Streaming ingestion of landed pages (Structured Streaming, restartable)."""
