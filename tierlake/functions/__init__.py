"""Column expressions for JSON parsing, content hashing, UTC timestamps and NaN-safe arithmetic."""
