"""Spark reporting, search, validation and booking processing for a rail ticket shop."""

from railspark.session import build_session
from railspark.sources.snapshot import Snapshot, read_table
from railspark.sources.store import Store

__all__ = ["Snapshot", "Store", "build_session", "read_table"]
