"""Data sources and scratch space: message brokers, file feeds and shared storage."""
