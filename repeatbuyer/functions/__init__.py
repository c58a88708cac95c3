"""Column expressions shared by the whole library."""
