"""Structured Streaming versions of the loads and reports, with checkpointed progress."""
