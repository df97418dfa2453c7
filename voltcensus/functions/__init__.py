"""Column expressions: header mapping, empty-to-NULL and integer parsing."""
