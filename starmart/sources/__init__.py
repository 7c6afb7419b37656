"""Reading source extracts and storing or reading star snapshots."""

from starmart.sources.tables import Sources, read_source, read_sources

__all__ = ["Sources", "read_source", "read_sources"]
