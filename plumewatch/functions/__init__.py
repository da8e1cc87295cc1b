"""Column expressions: fields, numbers, times, conditions and messages."""
