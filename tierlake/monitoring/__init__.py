"""Delivery and job monitoring: duplicates, offset gaps, skew, latency, idle feeds and job runs."""
