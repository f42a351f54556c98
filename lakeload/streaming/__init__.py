"""streaming of lakeload."""
