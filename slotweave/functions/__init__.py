"""Column expressions: definition parsing, key and value text, time zones."""
