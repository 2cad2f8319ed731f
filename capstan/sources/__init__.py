"""Readers for the landing tables."""

from capstan.sources.tables import DECLARED_SCHEMAS, read_table

__all__ = ["DECLARED_SCHEMAS", "read_table"]
