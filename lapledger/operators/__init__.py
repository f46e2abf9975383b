"""Domain-agnostic DataFrame operators that take columns, keys and thresholds as arguments."""
