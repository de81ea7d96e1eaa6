"""Batch and streaming bronze, silver and gold layers for any dataset definition."""
