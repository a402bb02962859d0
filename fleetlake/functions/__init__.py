"""Column expressions shared by every query."""
