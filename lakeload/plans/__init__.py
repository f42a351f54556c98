"""plans of lakeload."""
