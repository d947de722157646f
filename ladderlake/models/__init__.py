"""Models trained on the panel data. Spark aggregates sufficient statistics; only the final solve runs on the driver."""
