"""Writers: replaced tables, appended tables, incremental tables and views."""

from adoptlens.sinks.warehouse import Warehouse
from adoptlens.sinks.incremental import append_new, full_refresh

__all__ = ["Warehouse", "append_new", "full_refresh"]
