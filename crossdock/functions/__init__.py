"""Column expressions for exact quantity arithmetic, business dates and times, and sync marker serialization."""
