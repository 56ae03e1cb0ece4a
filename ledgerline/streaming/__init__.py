"""Structured Streaming jobs: order lines and upload calls processed as they arrive."""
