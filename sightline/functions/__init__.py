"""Column expressions: text parsing, box geometry, scoring rules, dates and recommendation lists."""
