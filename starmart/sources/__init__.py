"""Reading warehouse tables."""

from starmart.sources.tables import read_table, Warehouse

__all__ = ["read_table", "Warehouse"]
