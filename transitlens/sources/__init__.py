"""Reading tables and delimited text, and writing text outputs."""
