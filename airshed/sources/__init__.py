"""Readers for the landed tables and the stored feature table."""
