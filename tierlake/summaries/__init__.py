"""Compact summaries of large tables: sketches, Bloom filters and samples."""
