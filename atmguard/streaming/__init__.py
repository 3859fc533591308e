"""Structured Streaming jobs: continuous decoding and detection with checkpointed state."""
