"""Structured Streaming loads of arriving raw sale files, restartable from checkpoints."""
