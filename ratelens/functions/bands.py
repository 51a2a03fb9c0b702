"""The two age schemes of the rating reports. Upper bounds are inclusive, although the
labels overlap ('18-35' starts at 19). A null age gives a null label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (inclusive upper bound, label); the last band is everything above the previous bound.
AGE_BANDS = [(18, "0-18"), (35, "18-35"), (50, "35-50"), (None, "50+")]
AGE_GROUPS = [(18, "Teen"), (30, "Young Adult"), (50, "Adult"), (None, "Senior")]


def _banded(age: Column, scheme) -> Column:
    expr = None
    lower = None
    for upper, label in scheme:
        if upper is None:
            cond = age > lower
        else:
            cond = age <= upper
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        lower = upper
    return expr


def age_band(age: Column) -> Column:
    """'0-18', '18-35', '35-50' or '50+'."""
    return _banded(age, AGE_BANDS)


def age_group(age: Column) -> Column:
    """'Teen', 'Young Adult', 'Adult' or 'Senior'."""
    return _banded(age, AGE_GROUPS)


# Lower bounds (inclusive) of the rater activity bands, in ratings given; each band ends
# one below the next bound and the last is open-ended.
ACTIVITY_BAND_LOWS = (1, 20, 50, 100, 200, 500, 1000)


def activity_band_low(n: Column, lows=ACTIVITY_BAND_LOWS) -> Column:
    """The lower bound of the activity band holding a count ``n`` (null below the first)."""
    expr = None
    for low in reversed(lows):
        cond = n >= low
        expr = F.when(cond, F.lit(low)) if expr is None else expr.when(cond, F.lit(low))
    return expr.cast("bigint")


def activity_band_label(low: Column, lows=ACTIVITY_BAND_LOWS) -> Column:
    """'1-19', '20-49', ... or '1000+' for a band's lower bound."""
    expr = None
    for here, nxt in zip(lows, list(lows[1:]) + [None]):
        label = f"{here}+" if nxt is None else f"{here}-{nxt - 1}"
        cond = low == here
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
