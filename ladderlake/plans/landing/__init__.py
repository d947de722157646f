"""Land delivered files and validate their names, headers and column types."""
