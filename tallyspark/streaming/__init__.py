"""Structured Streaming jobs: checkpointed file streams with replay-safe ``foreachBatch``
sinks for the COVID feed, chat-message strikes and windows, and leave-status merges."""
