"""Column expressions: tokenising, normalising and seeded random draws."""
