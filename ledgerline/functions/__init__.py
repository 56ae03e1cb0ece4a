"""Column expressions used by the operators: text, numbers, dates and keys."""
