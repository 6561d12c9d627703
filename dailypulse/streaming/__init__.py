"""Structured Streaming versions of the daily KPIs, restartable from their checkpoints."""
