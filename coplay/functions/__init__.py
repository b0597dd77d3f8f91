"""Column expressions for safe casts, string and timestamp parsing, and row-wise arithmetic."""
