"""Weekly music charts on Spark: feed ingestion, catalog cleaning and weekly ranking."""

from chartwright.schemas import Catalog
from chartwright.session import build_session
from chartwright.sources.tables import read_catalog, read_table
from chartwright.sources.warehouse import Warehouse

__all__ = ["Catalog", "Warehouse", "build_session", "read_catalog", "read_table"]
