"""Calendar years of epoch-second instants in an explicit time zone.

The session time zone never enters: the instant is built as a UTC wall-clock value
without zone and converted to the named zone before the year is taken.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_year(ts: Column, tz: str = "UTC") -> Column:
    """Calendar year (BIGINT) of epoch seconds ``ts`` as seen in time zone ``tz``.

    In UTC the day number gives the year, which is several times faster than a zone
    conversion for every row.
    """
    if tz == "UTC":
        return F.year(F.date_from_unix_date(F.floor(ts / 86400).cast("int"))).cast("bigint")
    utc_wall = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), F.timestamp_add("SECOND", ts, utc_wall))
    return F.year(local).cast("bigint")
