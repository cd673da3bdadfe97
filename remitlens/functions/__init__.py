"""Column expressions: exact arithmetic, time, field validation and CSV splitting."""
