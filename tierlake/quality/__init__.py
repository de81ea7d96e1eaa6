"""Detect, diagnose and quarantine bad data so that no row is silently dropped."""
