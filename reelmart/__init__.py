"""A PySpark data warehouse for cinema ticket sales: ETL, reports, streaming and ML models."""

from reelmart.warehouse import Warehouse, open_warehouse

__all__ = ["Warehouse", "open_warehouse"]
