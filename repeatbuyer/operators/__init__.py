"""General-purpose DataFrame operators that stay parallel on large tables and skewed groups."""
