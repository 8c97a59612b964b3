"""Column expressions shared by operators: calendar parts, transforms, rounding."""
