"""Column expressions used by the operators: keys, URIs and JSON values."""

from lakeload.functions import jsonvalues, keys

__all__ = ["jsonvalues", "keys"]
