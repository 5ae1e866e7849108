"""Date parsing and formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlog.functions.text import strip

# YYYY-MM-DD, optionally followed by a space or T and HH:MM or HH:MM:SS.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?$"


def iso_timestamp(col: Column) -> Column:
    """Parse ISO match dates into TIMESTAMP_NTZ; every other form is null.

    The text is checked against the ISO shape first, then cast; the cast
    rejects impossible calendar values such as 2024-02-30 or 24:00. A
    zone-less timestamp keeps the session time zone from moving the value.
    """
    s = strip(col)
    return F.when(s.rlike(ISO_DATE_TEXT), s).try_cast("timestamp_ntz")


def format_day(col: Column) -> Column:
    """Format a timestamp as YYYY-MM-DD (null stays null)."""
    return F.date_format(col, "yyyy-MM-dd")
