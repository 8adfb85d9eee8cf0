"""Tillstar: retail sales analytics on a star schema, as PySpark jobs."""

from tillstar.schema import Star
from tillstar.session import build_session
from tillstar.sources.tables import read_star
from tillstar.sources.warehouse import Warehouse

__all__ = ["Star", "Warehouse", "build_session", "read_star"]
