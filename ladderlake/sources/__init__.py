"""Data sources and sinks: input tables, the landing folder, the lakehouse and model endpoints."""
