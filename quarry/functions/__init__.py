"""Column expressions: CSV line splitting, record building and exact numeric casts."""
