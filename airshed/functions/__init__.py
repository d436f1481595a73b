"""Column expressions: measures, calendar parts, bands and labels."""
