"""I/O for tables, incoming CSV files, saved reports and the shared work directory."""
