"""Declared schemas, readers for the six game logs and table publishing."""
