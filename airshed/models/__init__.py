"""Per-key models fitted with distributed aggregation or MLlib."""
