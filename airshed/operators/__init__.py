"""Relational building blocks: bucketed series windows, as-of joins, splits."""
