"""sources of lakeload."""
