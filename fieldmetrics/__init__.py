"""Farm production analytics on Spark: a harvest warehouse, its reports, statistics and forecasts."""

from fieldmetrics.session import build_session
from fieldmetrics.sources.store import Store
from fieldmetrics.sources.warehouse import Warehouse

__all__ = ["Store", "Warehouse", "build_session"]
