"""Readers for stored tables and uploaded CSV text."""

from matchlog.sources.tables import distinct_lines, read_table

__all__ = ["distinct_lines", "read_table"]
