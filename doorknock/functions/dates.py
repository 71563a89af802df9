"""Date parsing for the mixed formats of voter files.

Accepted: ``YYYY-MM-DD``, ``M/D/YYYY`` and ``M/D/YY`` (00-68 are 20xx,
69-99 are 19xx).  The century of a two-digit year is decided here rather
than by the parser, which would read 99 as 2099.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorknock.functions.text import blank

# Each accepted form other than YYYY-M-D, and the same date in that form.
_TO_ISO = (
    (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", "$3-$1-$2"),
    (r"^(\d{1,2})/(\d{1,2})/([0-5]\d|6[0-8])$", "20$3-$1-$2"),
    (r"^(\d{1,2})/(\d{1,2})/(\d{2})$", "19$3-$1-$2"),
)
# There is no year 0.
_ISO = r"^(?!0000)\d{4}-\d{1,2}-\d{1,2}$"


def parse_date(c: Column) -> Column:
    """A DATE for the accepted formats, NULL for anything else (or a bad day)."""
    iso = blank(c)
    for pattern, date in _TO_ISO:
        iso = F.regexp_replace(iso, pattern, date)
    return F.regexp_extract(iso, _ISO, 0).try_cast("date")


def parse_timestamp(c: Column) -> Column:
    """As :func:`parse_date`, as a midnight timestamp."""
    return parse_date(c).cast("timestamp")


def format_us_date(c: Column) -> Column:
    """MM/DD/YYYY for readable dates; other non-empty text is kept as it is."""
    return F.coalesce(F.date_format(parse_date(c), "MM/dd/yyyy"), blank(c))
