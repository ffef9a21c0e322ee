"""Column expressions used by the parsers and report writers."""
