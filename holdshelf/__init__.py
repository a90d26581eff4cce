"""Reports, audits and jobs on a library system's holds (reservations), for Apache Spark."""

from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources.tables import SourceTables

__all__ = ["DEFAULT_POLICY", "HoldsPolicy", "SourceTables"]
