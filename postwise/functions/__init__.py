"""Column expressions: JSON extraction, exact rounding, keys, calendar and text helpers."""
