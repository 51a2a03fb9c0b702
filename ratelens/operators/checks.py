"""Failing a query on bad data.

Two forms are offered:

* :func:`fail_where` keeps the check inside the plan. It is a filter, so Catalyst cannot
  prune it away when a later step reads fewer columns, and it fails the query at the
  first offending row on whatever executor meets it. No extra pass over the data.
* :func:`assert_none` runs a small aggregate first and raises in the caller before any
  output is written; jobs that must write nothing on bad input use it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fail_where(df: DataFrame, bad: Column, message: Column) -> DataFrame:
    """The rows of ``df`` unchanged; evaluating a row for which ``bad`` holds fails the query."""
    return df.where(F.coalesce(F.when(bad, F.raise_error(message)), F.lit(True)))


class BadInputError(ValueError):
    """Raised when input that must be valid is not."""


def assert_none(df: DataFrame, bad: Column, describe: Column, what: str) -> None:
    """Raise :class:`BadInputError` naming the first offending row (lowest ``describe``).

    ``describe`` must be an orderable column (a struct of position fields, say). The
    check is one distributed aggregate that returns a single row to the driver.
    """
    first = df.where(bad).agg(F.min(describe).alias("first")).first()["first"]
    if first is not None:
        raise BadInputError(f"{what}: {first}")
