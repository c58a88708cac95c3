"""Data I/O: schema definitions, source CSV files, stored tables and extracts."""
