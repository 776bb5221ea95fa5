"""I/O for input tables, output stores, CSV files, ledgers and the SQL catalog."""
