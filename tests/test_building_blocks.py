"""Each building block run on whole tables, compared with DuckDB SQL; the 32-bit float
report text is compared with NumPy's shortest float32 text instead."""

from __future__ import annotations

import numpy as np
import pytest

from conftest import assert_same_bag, data_root
from ratelens import building_blocks as B

SQL_CASES = sorted(n[:-4].lower() for n in dir(B) if n.endswith("_SQL") and not n.startswith("_"))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", SQL_CASES)
def test_block_matches_reference_sql(spark, name, folder_name):
    folder = str(data_root() / folder_name)
    assert_same_bag(getattr(B, name)(spark, folder), folder, getattr(B, name.upper() + "_SQL"))


def test_float_report_text(spark, sf001):
    from ratelens.plans import ratings as R
    from ratelens.catalog import table

    stats = {r["movie_id"]: r for r in R.movie_rating_stats(table(spark, sf001, "film_ratings"),
                                                           table(spark, sf001, "films")).collect()}
    for row in B.format_report_float(spark, sf001).collect():
        s = stats[row["movie_id"]]
        assert row["line"] == f"{s['title']}\tAverageRating: {str(np.float32(s['avg_rating']))} (TotalRatings: {s['n_ratings']})"
