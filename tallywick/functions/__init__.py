"""Column expressions for text, timestamps, record formatting and partition paths."""
