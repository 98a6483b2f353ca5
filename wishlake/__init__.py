"""A PySpark lakehouse for crawled shop listings: ingest, clean, publish and report."""

from wishlake.lake import Lake, Table
from wishlake.session import ObjectStore, lake_session

__all__ = ["Lake", "ObjectStore", "Table", "lake_session"]
