"""Column expressions for CSV fields, timestamps, geometry, archive names and links."""
