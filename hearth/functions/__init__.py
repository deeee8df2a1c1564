"""Column expressions: calendar parts, banding, hashing, null defaults."""
