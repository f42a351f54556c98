"""operators of lakeload."""
