"""Column expressions for strings, value parsing, timestamps, cleaning rules and validation checks."""
