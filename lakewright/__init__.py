"""Lakehouse jobs for vanilla PySpark: ingestion, transformation, governance and reporting."""

from lakewright.session import build_session
from lakewright.tables.lakehouse import Lakehouse
from lakewright.tables.table import Table

__all__ = ["Lakehouse", "Table", "build_session"]
