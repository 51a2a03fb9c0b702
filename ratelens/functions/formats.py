"""Number formats of the text reports.

* ``float_text``: the mean rounded to a 32-bit float and printed as the shortest decimal
  that reads back to it, always with a point (25/6 prints ``4.1666665``, 4 prints ``4.0``).
* ``fixed2_text``: two decimals rounded from the exact binary value, exact ties to even
  (3.625 prints ``3.62``; 2.675, stored just below, prints ``2.67``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def float_text(x: Column) -> Column:
    return x.cast("float").cast("string")


def fixed2_text(x: Column) -> Column:
    return F.call_function("format_number", x, F.lit("0.00"))


def float_text_sql(x: str) -> str:
    """DuckDB SQL for :func:`float_text` of the expression ``x``: the first of 1 to 10
    decimals whose text reads back to the same 32-bit float. Covers the plain-notation
    range of report means (0.001 and above in size); elsewhere it is null."""
    f = f"CAST(CAST({x} AS FLOAT) AS DOUBLE)"
    cases = []
    for d in range(1, 11):
        text = f"printf('%.{d}f', {f})"
        cases.append(f"WHEN CAST(CAST({text} AS DOUBLE) AS FLOAT) = CAST({x} AS FLOAT) THEN {text}")
    return "CASE " + " ".join(cases) + " END"
