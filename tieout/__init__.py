"""Reconcile a ledger with its bank statements on Apache Spark."""

from tieout.rules import Rules
from tieout.sources.books import Books
from tieout.sources.external import ExternalTable
from tieout.sources.versioned import VersionedTable

__all__ = ["Books", "ExternalTable", "Rules", "VersionedTable"]
