"""Effects of raters' traits and the fair film ranking, compared with dense least squares on small rows."""

from __future__ import annotations

import numpy as np
import pytest
from ratelens.plans.audience import audience_effects
from ratelens.plans.ratings import rater_age_bands

RATING = "user_id bigint, movie_id bigint, rating double, ts bigint"
RATER = "user_id bigint, gender string, age bigint, occupation_id bigint, zip string, line_no bigint"


def fitted(rows, weight=5.0):
    """The mean plus each key's number, for ``rows`` of (keys, rating), by dense least squares."""
    names = sorted({k for keys, _ in rows for k in keys}, key=str)
    mean = np.mean([x for _, x in rows])
    a = np.zeros((len(rows), len(names)))
    for i, (keys, _) in enumerate(rows):
        a[i, [names.index(k) for k in keys]] = 1
    y = np.array([x - mean for _, x in rows])
    return dict(zip(names, mean + np.linalg.solve(a.T @ a + weight * np.eye(len(names)), a.T @ y)))


def traits(spark, raters):
    """Each rater's traits, by the newest line."""
    frame = spark.createDataFrame(raters, RATER)
    groups = {r.user_id: r.age_group for r in rater_age_bands(frame).collect()}
    newest = {r[0]: r for r in sorted(raters, key=lambda r: r[5])}
    return frame, {u: (("gender", r[1]), ("age_group", groups[u]), ("occupation_id", None if r[3] is None else str(r[3])))
                   for u, r in newest.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_trait_effects_solve_the_least_squares(spark, seed):
    r = np.random.default_rng(seed)
    raters = [(u, [None, "", "F", "M", "m"][r.integers(5)], [None, 16, 24, 40, 70][r.integers(5)], int(r.integers(4)), None, u) for u in range(40)]
    raters.append((3, "F", 40, 9, None, 99))
    frame, own = traits(spark, raters)
    rows = [(int(u), int(m), float(np.clip(3 + (u % 5) * 0.3 - m % 4 * 0.4 + r.normal(0, 0.5), 0.5, 5)), 0)
            for u, m in zip(r.integers(0, 45, 600), np.minimum(r.integers(0, 40, 600), 20))]
    rows += rows[:30]
    used = [((*own[u], m), x) for u, m, x, _ in rows if u in own]
    want = fitted(used)
    ratings = spark.createDataFrame(rows + [(None, 1, 9.0, 0), (1, None, 9.0, 0), (1, 1, None, 0)], RATING)
    found = {(x.trait, x.value): x for x in audience_effects(ratings, frame).collect()}
    assert set(found) == {k for k in want if isinstance(k, tuple)}
    for key, x in found.items():
        plain = [y for keys, y in used if key in keys]
        assert abs(x.adjusted_mean - want[key]) < 1e-4 and abs(x.avg_rating - np.mean(plain)) < 1e-9 and x.n_ratings == len(plain)


def test_equal_ratings_have_no_effects(spark):
    frame, _ = traits(spark, [(u, "FM"[u % 2], 20 + u, u % 3, None, u) for u in range(9)])
    ratings = spark.createDataFrame([(u, m, 3.7, 0) for u in range(9) for m in range(u + 1)], RATING)
    found = audience_effects(ratings, frame).collect()
    assert found and all(abs(x.adjusted_mean - 3.7) < 1e-9 for x in found)
    assert audience_effects(ratings.limit(0), frame).collect() == audience_effects(ratings, frame.limit(0)).collect() == []
