"""Column expressions that split delimited lines and read numbers from text fields.

Two reading conventions occur in the rating files:

* lenient: a final carriage return ends the line, trailing empty fields
  are dropped, and every field is trimmed of the control and space characters
  U+0000-U+0020 before it is read;
* strict: fields keep their spacing, but a number may carry white space
  around it.

Numbers are read with explicit patterns rather than a bare cast, because a cast also
accepts forms the files must reject (``NaN``, ``Infinity``, padded text) and because
ANSI casts fail the whole job instead of returning null.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer: decimal digits with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A decimal: 3.5, 4, -1.0, .5, 4. or 1e3; words such as NaN or Infinity do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Characters a lenient field is trimmed of: U+0000 to U+0020.
_CONTROL_RUN = r"[\x00-\x20]+"
# White space a strict number may carry around it.
_SPACE_RUN = r"[\t\n\x0b\x0c\r\x1c-\x1f ]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_final_cr(line: Column | str) -> Column:
    """The line without one carriage return at its very end."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def trim_control(c: Column | str) -> Column:
    """Strip characters U+0000-U+0020 from both ends (tabs and control characters too)."""
    return F.regexp_replace(_col(c), rf"^{_CONTROL_RUN}|{_CONTROL_RUN}\z", "")


def trim_space(c: Column | str) -> Column:
    """Strip white space from both ends."""
    return F.regexp_replace(_col(c), rf"^{_SPACE_RUN}|{_SPACE_RUN}\z", "")


def split_keep_all(c: Column | str, sep: str) -> Column:
    """Split at a literal separator, keeping every piece, empty ones included."""
    return F.split(_col(c), re.escape(sep), -1)


def split_drop_trailing(c: Column | str, sep: str) -> Column:
    """Split at a literal separator and drop the empty pieces at the end.

    A text made only of separators, or an empty text, gives an empty array.
    """
    esc = re.escape(sep)
    body = F.regexp_replace(_col(c), rf"(?:{esc})+\z", "")
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, esc, -1))


def field(fields: Column, i: int) -> Column:
    """The i-th (0-based) field of a split line, or null when the line is shorter."""
    return F.get(fields, i)


def parse_long(text: Column) -> Column:
    """A 64-bit integer, or null when the text is not one (overflow included)."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_int(text: Column) -> Column:
    """A 32-bit integer, or null when the text is not one (overflow included)."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """A double from a plain decimal, or null when the text is not one."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def is_blank(line: Column | str) -> Column:
    """True for a line that holds nothing but characters U+0000-U+0020."""
    return ~_col(line).rlike(r"[^\x00-\x20]")


def empty_to_null(c: Column) -> Column:
    """Null for an empty text, the text otherwise."""
    return F.when(c != "", c)
