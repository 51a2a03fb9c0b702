"""Sittings, prior records and yearly summaries, compared with SQL and exact results."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest

from conftest import assert_same_bag
from ratelens import runners
from ratelens.plans import sittings, summaries

RATING = "user_id bigint, movie_id bigint, rating double, ts bigint"


@pytest.mark.parametrize("query, sql", [(runners.rater_sittings, sittings.RATER_SITTINGS_SQL),
                                        (runners.ratings_with_prior_record, sittings.RATINGS_WITH_PRIOR_RECORD_SQL)])
def test_equals_reference_sql(spark, sf001, odd_dir, query, sql):
    for folder in (sf001, odd_dir):
        assert_same_bag(query(spark, folder), folder, sql)


def test_a_sitting_goes_on_over_spans_of_time(spark, monkeypatch):
    monkeypatch.setattr(sittings, "SPAN", 1000)
    times = [-50, 100, 100, 990, 1010, 1900, 2800, 3700, 9000, 9100, 9990, 11_500, None]
    rows = spark.createDataFrame([(1, None, 4.0, t) for t in reversed(times)] + [(1, 2, None, 5000), (None, 2, 3.0, 5000)], RATING)
    found = sorted(tuple(r) for r in sittings.rater_sittings(rows, gap=900).collect())
    assert found == [(1, -50, 3700, 3750, 8, 4.0), (1, 9000, 9990, 990, 3, 4.0), (1, 11_500, 11_500, 0, 1, 4.0)]


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_sittings_of_raters_with_few_and_many_ratings(spark, monkeypatch):
    monkeypatch.setattr(sittings, "SPAN", 1000)
    times = {1: [*range(-2500, 2500, 125), *range(3000, 9000, 400), 3000, 3000], **{u: [0, 0, u, 2 * u, 5000] for u in range(2, 150)}}
    rows = [(u, u, float(t % 6), t) for u, found in times.items() for t in found]
    odd = [(None, 1, 5.0, 0), (1, 1, None, 2800), (2, 1, 5.0, None)]
    data = spark.createDataFrame(rows + odd, RATING)
    assert sittings._large(data.dropna(), "user_id") == [[1]]
    expected = []
    for user, found in times.items():
        groups = []
        for t in sorted(found):
            if not groups or t - groups[-1][-1] > 125:
                groups.append([])
            groups[-1].append(t)
        expected += [(user, g[0], g[-1], g[-1] - g[0], len(g), sum(t % 6 for t in g) / len(g)) for g in groups]
    assert sorted(tuple(r) for r in sittings.rater_sittings(data, gap=125).collect()) == sorted(expected)


def test_sittings_move_each_rating_once(spark):
    rows = spark.createDataFrame([(i, i, 3.0, i) for i in range(1000)], RATING)
    assert shuffles(sittings.rater_sittings(rows)) == 1
    assert sittings.rater_sittings(rows.limit(0)).count() == 0


def test_prior_records_go_on_over_spans_of_time(spark, monkeypatch):
    monkeypatch.setattr(sittings, "SPAN", 1000)
    rows = [(u, f, float((u + f + t) % 5), t) for u, f, times in ((1, 1, range(-2500, 3000, 250)), (1, 2, (0, 0, 999, 1000)), (2, 1, (0, 1000)))
            for t in times] + [(2, 1, 4.0, 1000)] * 2 + [(u, u, 2.0, u % 7) for u in range(3, 400)]
    odd = [(None, 1, 5.0, 0), (1, None, 5.0, 0), (1, 1, None, 0), (1, 1, 5.0, None)]
    data = spark.createDataFrame(rows + odd, RATING)
    assert all(1 in large and 300 not in large for large in sittings._large(data.dropna(), "movie_id", "user_id"))

    def record(at, row):
        earlier = [r[2] for r in rows if r[at] == row[at] and r[3] < row[3]]
        return len(earlier), sum(earlier) / len(earlier) if earlier else None

    found = Counter(tuple(r) for r in sittings.ratings_with_prior_record(data).collect())
    assert found == Counter((*r, *record(1, r), *record(0, r)) for r in rows)


def test_prior_records_move_each_rating_once_for_its_film_and_once_for_its_rater(spark):
    rows = spark.createDataFrame([(i, i, 3.0, i) for i in range(1000)], RATING)
    assert shuffles(sittings.ratings_with_prior_record(rows)) == 2
    assert sittings.ratings_with_prior_record(rows.limit(0)).count() == 0


@pytest.fixture(scope="module")
def groups(spark, sf001):
    """All ratings per (film, genre, year), from plain rows."""
    found = defaultdict(list)
    rows = spark.read.parquet(f"{sf001}/film_ratings.parquet").dropna(subset=["movie_id", "rating", "ts"]).collect()
    facts = runners.rating_genre_facts(spark, sf001).dropna(subset=["ts"]).collect()
    for film, genre, r in [(r.movie_id, None, r) for r in rows] + [(None, r.genre, r) for r in facts]:
        for year in (datetime.fromtimestamp(r.ts, timezone.utc).year, None):
            found[film, genre, year].append((r.user_id, r.rating))
    return found


def test_quartiles_are_within_their_error(spark, sf001, groups):
    found = runners.film_rating_quartiles(spark, sf001).collect()
    assert len(found) == len(groups)
    for r in found:
        values = [v for _, v in groups[r.movie_id, r.genre, r.year]]
        assert r.n_ratings == len(values) and r.q1 <= r.median <= r.q3
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert q in values and sum(v < q for v in values) <= (p + 0.01) * len(values)
            assert sum(v <= q for v in values) >= (p - 0.01) * len(values)


def test_audiences_are_within_their_error(spark, sf001, groups):
    found = {(r.movie_id, r.genre, r.year): r.raters for r in runners.audience_reach(spark, sf001).collect()}
    exact = {k: len({u for u, _ in v if u is not None}) for k, v in groups.items()}
    exact = {k: n for k, n in exact.items() if n}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())


def test_any_span_of_years_comes_from_stored_summaries(spark):
    day = lambda year: int(datetime(year, 6, 1, tzinfo=timezone.utc).timestamp())
    rows = [(u, 1, float(y - 2000), day(y)) for y in (2001, 2002, 2003) for u in range(y - 2000, y - 1990)]
    ratings = spark.createDataFrame(rows, RATING)
    films = spark.createDataFrame([], "movie_id bigint, title string, genres string, line_no bigint")
    years = summaries.audience_summaries(ratings, films)
    assert round(summaries.raters(summaries.audience_over_years(years, 2002, 2003)).first().raters) == 11
    spread = summaries.rating_summaries(ratings, films)
    assert summaries.quartiles(summaries.ratings_over_years(spread, last=2002)).first().median in (1.0, 2.0)
