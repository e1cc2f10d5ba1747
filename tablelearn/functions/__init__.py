"""Column expressions: date and clock text parsing, hour labels, key hashing, text tokens."""
