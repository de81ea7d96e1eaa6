"""Streaming query startup, supervision, metrics and stateful operators."""
