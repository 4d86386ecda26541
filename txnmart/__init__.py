"""Turn messy transaction feeds into an audited star schema with Spark."""

from txnmart.session import build_session, configure
from txnmart.sources.tables import ExportFolder
from txnmart.sources.warehouse import Warehouse, open_tables, sandbox

__all__ = [
    "ExportFolder",
    "Warehouse",
    "build_session",
    "configure",
    "open_tables",
    "sandbox",
]
